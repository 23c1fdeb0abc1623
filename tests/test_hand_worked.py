"""Small made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from orderscope import jobs
from orderscope.plans import customers, markets, products, sketches
from orderscope.sources.schema import ORDER_LINE_SCHEMA


def _lines(spark, *rows):
    names = [field.name for field in ORDER_LINE_SCHEMA.fields]
    made = [tuple({"row_id": n, **row}.get(name) for name in names) for n, row in enumerate(rows)]
    return spark.createDataFrame(made, ORDER_LINE_SCHEMA)


def test_totals_have_a_row_on_an_empty_table(spark):
    empty = _lines(spark)
    assert [tuple(r) for r in customers.repeat_purchase_rate(empty).collect()] == [("all", None, 0, 0, None)]
    assert [tuple(r) for r in markets.region_state_rollup(empty).collect()] == [("total", None, None, None, 0)]
    assert [tuple(r) for r in products.category_subcategory_rollup(empty).collect()] == [("total", None, None, None, 0)]


def test_pareto_classes_follow_the_share_when_revenue_is_negative(spark):
    lines = _lines(
        spark,
        {"product_id": "P1", "sales": Decimal(-5)},
        {"product_id": "P2", "sales": Decimal(-85)},
        {"product_id": "P3", "sales": Decimal(-10)},
    )
    found = {r["product_id"]: (r["cumulative_share_percent"], r["abc_class"]) for r in products.product_pareto(lines).collect()}
    assert found == {"P1": (Decimal(5), "A"), "P3": (Decimal(15), "A"), "P2": (Decimal(100), "C")}


def test_segment_moves_count_the_revenue_of_lines_without_a_segment(spark):
    def line(year, segment, sales):
        return {"customer_id": "C", "order_date": dt.date(year, 5, 1), "segment": segment, "sales": Decimal(sales)}

    lines = _lines(spark, line(2022, "Consumer", 10), line(2022, None, 5), line(2023, " ", 7), line(2024, "corporate", 1))
    moves = [tuple(r) for r in customers.customer_segment_migration(lines).collect()]
    assert moves == [
        (2022, 2023, "Consumer", None, 1, Decimal(100), Decimal(15), Decimal(7)),
        (2023, 2024, None, "Corporate", 1, Decimal(100), Decimal(7), Decimal(1)),
    ]


def test_shipping_day_percentiles(spark):
    day = dt.date(2024, 1, 1)
    lines = _lines(
        spark,
        *[{"ship_mode": "Standard", "order_date": day, "ship_date": day + dt.timedelta(n)} for n in range(1, 101)],
        {"ship_mode": "Express", "order_date": day, "ship_date": day},
        {"ship_mode": "Express", "order_date": day},
    )
    found = [tuple(r) for r in sketches.approx_shipping_days_percentiles(lines).collect()]
    assert found == [("Express", 1, 0, 0, 0), ("Standard", 100, 50, 90, 99)]


def test_running_a_storing_job_again_replaces_its_table(spark, small):
    first = jobs.write_order_lines_partitioned(spark, small)
    files, rows = set(first.inputFiles()), first.count()
    again = jobs.write_order_lines_partitioned(spark, small)
    assert again.count() == rows
    assert not files & set(again.inputFiles())
    assert {f.rsplit("/order_year", 1)[0] for f in files} == {f.rsplit("/order_year", 1)[0] for f in again.inputFiles()}


def test_revenue_bridge_adds_up_over_a_year_without_lines(spark):
    def line(customer, year, sales):
        return {"customer_id": customer, "order_date": dt.date(year, 5, 1), "sales": None if sales is None else Decimal(sales)}

    lines = _lines(
        spark,
        *[line("A", 2019, 100), line("B", 2019, 50), line("C", 2019, 30), line("D", 2019, 20)],
        *[line("A", 2020, 130), line("B", 2020, 40), line("C", 2020, None), line("E", 2020, 5)],
        line("A", 2023, 7),
    )
    found = [tuple(map(int, [v or 0 for v in r])) for r in customers.customer_revenue_bridge(lines).collect()]
    # Year; opening, gained, growth, decline, lost, closing; customers gained and lost; percent retained.
    assert found == [
        (2020, 200, 5, 30, -40, -20, 175, 1, 1, 85),
        (2021, 175, 0, 0, 0, -175, 0, 0, 4, 0),
        (2022, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (2023, 0, 7, 0, 0, 0, 7, 1, 0, 0),
    ]
    assert customers.customer_revenue_bridge(_lines(spark)).count() == 0
