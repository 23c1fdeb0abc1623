"""The published order lines: only changed months are written, and reruns change nothing."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscope.plans import publishing, recommendations, standardize, star_schema
from orderscope.session import scratch_path
from orderscope.sources.schema import CORRECTION_SCHEMA, FEED_SCHEMA, ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA
from orderscope.sources.tables import order_lines
from tests.edge_rows import edge_lines


def _local(path):
    return path.removeprefix("file:")


def _files(path):
    return {
        os.path.relpath(os.path.join(folder, name), _local(path)): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(_local(path))
        for name in names
        if name.endswith(".parquet")
    }


def _correction(change, row_id, when, kind, **new):
    return (change, row_id, when, kind, new.get("sales"), new.get("ship_date"), None, None)


def _feed_line(received, **values):
    row = dict.fromkeys([field.name for field in FEED_SCHEMA.fields]) | {"source_file": "a.csv", "received_at": received} | values
    return tuple(row[field.name] for field in FEED_SCHEMA.fields)


NOON = dt.datetime(2024, 12, 1, 12)
#: Made-up feed line for row 6, whose stored copy lacks a postal code.
MENDED = _feed_line(
    NOON, row_id="6", order_id="O5", order_date="05/12/2022", customer_id="C5", product_id="P5", region="West", postal_code="90005", sales="7"
)


def test_only_changed_months_are_written(spark):
    clean, quarantine = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")

    def refresh(feed, corrections):
        tables = spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(corrections, CORRECTION_SCHEMA)
        return publishing.refresh_order_lines(edge_lines(spark), *tables, clean, quarantine)

    def ids(path):
        return sorted(row["row_id"] for row in publishing.published_lines(spark, path).collect())

    assert refresh([], []) == {"clean": 4, "quarantine": 5}
    assert (ids(clean), ids(quarantine)) == ([1, 2, 3, 4, 9], [5, 6, 7, 8, 10, 11])
    before = _files(clean)
    assert refresh([], []) == {"clean": 0, "quarantine": 0} and _files(clean) == before

    # A deleted line empties its month, and the feed mends a quarantined one.
    deleted = _correction(1, 3, NOON, "DELETE")
    assert refresh([MENDED], [deleted]) == {"clean": 2, "quarantine": 1}
    assert (ids(clean), ids(quarantine)) == ([1, 2, 4, 6, 9], [5, 7, 8, 10, 11])
    after = _files(clean)
    assert {name for name in before if after.get(name) != before[name]} == {name for name in before if "order_year=2020/order_month=2/" in name}
    assert {name.rsplit("/", 1)[0] for name in after.keys() - before.keys()} == {"order_year=2020/order_month=2", "order_year=2022/order_month=12"}

    # Corrections that the feed line already knew change nothing; a later one does.
    known, later = _correction(2, 6, NOON, "update", sales=Decimal(1)), _correction(3, 6, NOON + dt.timedelta(1), "update", sales=Decimal(9))
    assert refresh([MENDED], [deleted, known]) == {"clean": 0, "quarantine": 0}
    assert refresh([MENDED], [deleted, known, later]) == {"clean": 1, "quarantine": 0}
    assert publishing.published_lines(spark, clean).where("row_id = 6").first()["sales"] == 9


def test_the_commonest_spelling_wins(spark):
    lines = edge_lines(spark).limit(0)
    # Made-up variants: a no-break space, capitals, ties, a short postal code, NULL and an empty text.
    regions = ["West", "West\u00a0", "WEST", " east", "East", "", None, "west"]
    rows = [{"row_id": n, "region": region, "postal_code": "123", "order_id": "O 1 "} for n, region in enumerate(regions)]
    lines = lines.unionByName(spark.createDataFrame(rows, "row_id long, region string, postal_code string, order_id string"), allowMissingColumns=True)
    found = {row["row_id"]: row for row in standardize.standardize_order_lines(lines).collect()}
    assert [found[n]["region"] for n in range(8)] == ["West", "West", "West", "East", "East", "", None, "West"]
    assert {(row["postal_code"], row["order_id"]) for row in found.values()} == {("00123", "O 1")}
    assert standardize.standardize_order_lines(lines.limit(0)).count() == 0


def test_dimensions_take_the_latest_known_value(spark):
    first, last = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    # Made-up lines: the later day beats the greater row id, which beats the greater name.
    rows = [
        ("A", first, 2**63 - 1, "z", "s1"), ("A", last, -(2**63), "b", None), ("A", last, -(2**63), "a", None),
        ("B", None, 2**63 - 1, "z", None), ("B", dt.date(1, 1, 1), -(2**63), "a", None),
        ("C", None, None, "z", "s1"), ("C", None, -(2**63), "a", "s2"), ("C", None, 5, None, None),
        (None, last, 9, "z", "s3"),
    ]
    lines = spark.createDataFrame(rows, "customer_id string, order_date date, row_id long, customer_name string, segment string")
    found = sorted(tuple(row) for row in star_schema.dim_customer(lines).collect())
    assert found == [("#A", "A", "b", "s1"), ("#B", "B", "a", None), ("#C", "C", "a", "s2"), ("unknown", None, None, None)]


def test_star_schema_of_an_empty_table(spark):
    found = star_schema.build_star_schema(edge_lines(spark).limit(0), scratch_path(spark, "star")).collect()
    assert {row[0]: row[1:] for row in found} == {
        "fact_sales": (0, None), "dim_customer": (1, None), "dim_product": (1, None), "dim_location": (0, None), "dim_date": (1, None),
    }


@pytest.mark.parametrize("n", [1, 5])
def test_recommendations_worked_by_hand(spark, n):
    # Made-up orders: A and B meet twice, B and C once; X bought C and D without an order id.
    bought = [("1", "U", "A"), ("1", "U", "B"), ("2", "V", "A"), ("2", "V", "B"), ("3", "W", "B"), ("3", "W", "C"), (None, "X", "C"), (None, "X", "D"), ("4", None, "A")]
    lines = spark.createDataFrame(bought * 2, "order_id string, customer_id string, product_id string")
    found = [tuple(row) for row in recommendations.product_recommendations(lines, n).collect()]
    ab, bc = Decimal("0.500000000"), Decimal("0.333333333")  # 2 of 4 orders, 1 of 3
    assert found == [("U", "C", bc, 1), ("V", "C", bc, 1), ("W", "A", ab, 1), ("X", "B", bc, 1)]


def test_recommendations_are_the_same_however_customers_are_dealt(spark, small, monkeypatch):
    lines = order_lines(spark, small)
    expected = recommendations.product_recommendations(lines).collect()
    monkeypatch.setattr(recommendations, "WIDE_CUSTOMER", 20)
    monkeypatch.setattr(recommendations, "BLOCK_ROWS", 100)
    assert expected and recommendations.product_recommendations(lines).collect() == expected


def test_recommendations_for_no_lines(spark):
    assert recommendations.product_recommendations(edge_lines(spark).limit(0)).count() == 0
