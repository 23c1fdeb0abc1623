"""Tenure bands and segment moves on made-up lines built here."""

import datetime as dt
from decimal import Decimal

from orderscope.plans import customers
from orderscope.sources.schema import ORDER_LINE_SCHEMA


def _line(row_id, customer, day, segment, sales):
    # Made-up order line: only the fields these analyses read are varied.
    return (
        row_id, f"O{row_id}", dt.date.fromisoformat(day), None, "Road", customer, "Name", segment,
        "X", "c", "S", "00001", "East", "P1", "Tech", "Phones", "Phone",
        Decimal(sales) if sales is not None else None,
    )


ROWS = [
    # A: Consumer in 2020, spelled two ways; Corporate in 2021 (a move).
    _line(1, "A", "2020-01-05", "Consumer", "100"),
    _line(2, "A", "2020-03-05", " consumer ", "50"),
    _line(3, "A", "2021-02-01", "Corporate", "200"),
    # B: Corporate in 2020; in 2022 one line each of two segments (tie, so
    # the alphabetically first, corporate, wins); 2021 is skipped.
    _line(4, "B", "2020-06-01", "Corporate", "10"),
    _line(5, "B", "2022-06-01", "Home Office", "20"),
    _line(6, "B", "2022-07-01", "CORPORATE", "30"),
    # C: a single year, so no move; a NULL segment line is left out.
    _line(7, "C", "2021-01-01", "Consumer", "5"),
    _line(8, "C", "2021-01-02", None, "5"),
    # D: a NULL sale in its first month, then a sale 30 months later.
    _line(9, "D", "2020-01-31", "Consumer", None),
    _line(10, "D", "2022-07-01", "Consumer", "40"),
]


def _lines(spark):
    return spark.createDataFrame(ROWS, ORDER_LINE_SCHEMA)


def test_segment_moves_ignore_spelling_and_break_ties_by_name(spark):
    rows = [tuple(r) for r in customers.customer_segment_migration(_lines(spark)).collect()]
    # Two customers leave Consumer in 2020 (A and D); D's 2020 sale is NULL.
    assert rows == [
        (2020, 2021, "Consumer", "Corporate", 1, Decimal("50.00"), Decimal("150.00"), Decimal("200.00")),
        (2020, 2022, "Consumer", "Consumer", 1, Decimal("50.00"), None, Decimal("40.00")),
        (2020, 2022, "Corporate", "Corporate", 1, Decimal("100.00"), Decimal("10.00"), Decimal("50.00")),
    ]


def test_tenure_bands_count_customers_once_per_band(spark):
    rows = [tuple(r) for r in customers.customer_tenure_value(_lines(spark)).collect()]
    # Months since the first month: A 0, 2, 13; B 0, 24, 25; C 0; D 0, 30.
    # Band revenue 120 / 50 / 200 / 90 of 460.
    assert rows == [
        ("0 months", 0, 4, Decimal("120.00"), Decimal("26.09"), Decimal("30.00")),
        ("1-5 months", 1, 1, Decimal("50.00"), Decimal("10.87"), Decimal("50.00")),
        ("12-23 months", 12, 1, Decimal("200.00"), Decimal("43.48"), Decimal("200.00")),
        ("24+ months", 24, 2, Decimal("90.00"), Decimal("19.57"), Decimal("45.00")),
    ]


def test_tenure_labels_follow_the_bounds():
    assert customers._tenure_labels((1, 3)) == [(0, "0 months"), (1, "1-2 months"), (3, "3+ months")]
