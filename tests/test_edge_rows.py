"""Hand-checked results on the made-up edge rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderscope.plans import customers, kpis, markets, products, quality, shipping, trends
from tests.edge_rows import edge_lines


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_overview_counts_copies_and_skips_null_dates(spark):
    (row,) = _rows(quality.dataset_overview(edge_lines(spark)))
    assert row[0] == 12
    assert str(row[1]) == "2020-01-10" and str(row[2]) == "2024-03-10"


def test_missing_values_ignore_ship_date(spark):
    (row,) = _rows(quality.missing_values(edge_lines(spark)))
    assert row == (1, 1, 1, 1, 1, 1, 2)


def test_exact_duplicates_count_all_copies(spark):
    rows = _rows(quality.exact_duplicates(edge_lines(spark)))
    assert len(rows) == 1 and rows[0][0] == 4 and rows[0][-1] == 2


def test_shipping_time_stats_over_lines(spark):
    assert _rows(quality.shipping_time_stats(edge_lines(spark))) == [(-2, 6, Decimal("2.60"))]


def test_executive_kpis_average_over_order_totals(spark):
    (row,) = _rows(kpis.executive_kpis(edge_lines(spark)))
    assert row == (Decimal("14061.00"), 9, 7, Decimal("1757.63"), Decimal("2008.71"))


def test_purchase_frequency_rounds_half_up(spark):
    assert _rows(kpis.purchase_frequency(edge_lines(spark))) == [(Decimal("1.13"),)]


def test_yoy_growth_uses_previous_present_year(spark):
    growth = {r[0]: r[3] for r in _rows(trends.yoy_growth(edge_lines(spark)))}
    assert growth == {
        None: None,
        2020: Decimal("19899.99"),
        2022: Decimal("-59.99"),
        2023: Decimal("-100.00"),
        2024: None,
    }


def test_running_revenue_rounds_last(spark):
    rows = _rows(trends.running_revenue(edge_lines(spark)))
    assert rows[0][0] is None and rows[0][1] == Decimal("50.00")
    assert rows[-1][2] == Decimal("14061.00")


def test_state_rank_ties_share_and_leave_gap(spark):
    ranks = {(r[0], r[1]): r[3] for r in _rows(markets.state_rank_in_region(edge_lines(spark)))}
    assert ranks[("East", "S1")] == 1 and ranks[("East", "S2")] == 2
    assert ranks[("West", "S3")] == 1 and ranks[("West", "S4")] == 1 and ranks[("West", "S5")] == 3
    assert ranks[(None, "S6")] == 1


def test_category_share(spark):
    shares = {r[0]: r[2] for r in _rows(products.category_share(edge_lines(spark)))}
    assert shares == {"Tech": Decimal("71.12"), "Office": Decimal("28.88")}


def test_value_tiers_test_the_unrounded_sum(spark):
    tiers = {r[0]: (r[2], r[4]) for r in _rows(customers.customer_value_segments(edge_lines(spark)))}
    assert tiers["C1"][1] == "High Value"
    assert tiers["C2"] == (Decimal("5000.00"), "Medium Value")
    assert tiers["C6"][1] == "Low Value" and tiers[None][1] == "Low Value"


def test_revenue_concentration_with_few_customers(spark):
    assert _rows(customers.revenue_concentration(edge_lines(spark))) == [
        (Decimal("14061.00"), Decimal("5000.00"), Decimal("35.56"))
    ]


def test_shipping_by_mode_counts_an_order_in_each_mode(spark):
    modes = {r[0]: r[1:] for r in _rows(shipping.shipping_by_mode(edge_lines(spark)))}
    assert modes["Road"] == (6, Decimal("4051.01"), Decimal("4.50"))
    assert modes["Air"] == (5, Decimal("10010.00"), Decimal("0.40"))


def test_speed_bands_negative_fast_and_unknown_slow(spark):
    bands = {r[0]: (r[1], r[2]) for r in _rows(shipping.shipping_speed_groups(edge_lines(spark)))}
    assert bands == {
        "Fast: 0-2 days": (4, Decimal("40.00")),
        "Slow: 6+ days": (3, Decimal("30.00")),
        "Standard: 3-5 days": (3, Decimal("30.00")),
    }


def test_top_products_per_category_tie_break(spark):
    rows = _rows(products.top_products_per_category(edge_lines(spark)))
    office = [(r[1], r[4]) for r in rows if r[0] == "Office"]
    tech = [(r[1], r[2]) for r in rows if r[0] == "Tech"]
    assert office == [("P3", 1), ("P4", 2), (None, 3)]
    assert tech == [("P1", "Phone"), ("P2", "Case"), ("P1", "Phone v2")]


def test_low_performing_products_null_revenue_first(spark):
    rows = _rows(products.low_performing_products(edge_lines(spark), min_orders=2))
    assert [(r[0], r[4]) for r in rows] == [("P6", None), ("P5", Decimal("11.01")), ("P1", Decimal("8000.00"))]


def test_every_analysis_runs_on_an_empty_table(spark):
    empty = edge_lines(spark).limit(0)
    for fn in (quality.dataset_overview, quality.missing_values, kpis.executive_kpis, kpis.purchase_frequency):
        assert len(_rows(fn(empty))) == 1
    (overview,) = _rows(quality.dataset_overview(empty))
    assert overview == (0, None, None)
    for fn in (trends.monthly_sales, markets.sales_by_region, products.top_products, customers.customer_history):
        assert _rows(fn(empty)) == []


def test_an_empty_table_still_has_eighteen_column_profiles(spark):
    rows = quality.column_profile(edge_lines(spark).limit(0)).collect()
    assert len(rows) == 18 and all(tuple(row)[1:] == (0, 0, 0) for row in rows)


def test_repeated_rows_are_compared_in_full(spark):
    lines = edge_lines(spark)
    swapped = lines.where("row_id = 1").withColumns({"city": F.col("state"), "state": F.col("city")})
    (row,) = quality.exact_duplicates(lines.unionByName(swapped)).collect()
    assert (row["row_id"], row["duplicate_count"]) == (4, 2)
