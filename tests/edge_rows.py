"""A dozen made-up order lines covering NULL keys, ties, a year gap, a revenue
threshold, a split shipment, a line shipped before its order and a repeated row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderscope.sources.schema import ORDER_LINE_SCHEMA


def d(text):
    return dt.date.fromisoformat(text) if text else None


def m(text):
    return Decimal(text) if text is not None else None


# Made-up rows: row_id, order_id, order_date, ship_date, ship_mode, customer_id,
# customer_name, segment, country, city, state, postal_code, region,
# product_id, category, sub_category, product_name, sales.
ROWS = [
    (1, "O1", d("2020-01-10"), d("2020-01-12"), "Air", "C1", "N1", "Consumer", "X", "a", "S1", "01001", "East", "P1", "Tech", "Phones", "Phone", m("3000")),
    (2, "O1", d("2020-01-10"), d("2020-01-15"), "Road", "C1", "N1", "Consumer", "X", "a", "S1", "01001", "East", "P2", "Tech", "Phones", "Case", m("2000")),
    (3, "O2", d("2020-02-28"), d("2020-03-01"), "Air", "C2", "N2", "Corporate", "X", "b", "S2", "01002", "East", "P1", "Tech", "Phones", "Phone", m("4999.996")),
    (4, "O3", d("2022-11-01"), d("2022-11-07"), "Road", "C3", "N3", "Home Office", "X", "c", "S3", "90003", "West", "P3", "Office", "Paper", "Pad", m("1000")),
    (4, "O3", d("2022-11-01"), d("2022-11-07"), "Road", "C3", "N3", "Home Office", "X", "c", "S3", "90003", "West", "P3", "Office", "Paper", "Pad", m("1000")),
    (5, "O4", d("2022-11-20"), d("2022-11-18"), "Air", "C4", "N4", "Consumer", "X", "d", "S4", "90004", "West", "P4", "Office", "Paper", "Card", m("2000")),
    (6, "O5", d("2022-12-05"), None, "Road", "C5", "N5", "Consumer", "X", "e", "S5", None, "West", "P5", "Office", "Pens", "Pen", m("1.005")),
    (7, "O6", d("2023-01-03"), d("2023-01-06"), "Road", "C6", "N6", "Corporate", "X", "e", "S5", "90005", "West", "P6", "Office", "Pens", "Ink", None),
    (8, None, d("2023-01-04"), d("2023-01-04"), "Air", None, None, "Consumer", "X", "e", "S5", "90005", "West", "P1", "Tech", "Phones", "Phone v2", m("0")),
    (9, "O7", d("2024-03-01"), d("2024-03-01"), "Air", "C5", "N5", "Consumer", "X", "e", "S5", "90005", "West", "P5", "Office", "Pens", "Pen", m("10")),
    (10, "O8", None, d("2024-03-05"), "Road", "C7", "N7", "Consumer", "X", "f", "S6", "90006", None, None, "Office", "Pens", "Clip", m("50")),
    (11, "O9", d("2024-03-10"), d("2024-03-14"), "Road", "C6", "N6", "Corporate", "X", "e", "S5", "90005", "West", "P6", "Office", "Pens", "Ink", None),
]


def edge_lines(spark):
    return spark.createDataFrame(ROWS, ORDER_LINE_SCHEMA)
