"""Missing fields are filled with what most related lines say, and never guessed."""

from orderscope.plans.completion import fill_missing_fields
from orderscope.session import scratch_path
from orderscope.sources.schema import ORDER_LINE_COLUMNS
from orderscope.sources.tables import order_lines
from tests.edge_rows import edge_lines


def test_fields_filled_by_hand(spark):
    # Made-up lines: order A is known by two of three lines, order B is tied, and a copy counts once.
    names = "row_id long, order_id string, customer_id string, segment string, state string, region string"
    rows = [
        (1, "A", "C1", None, "S1", "East"),
        (2, "A", "C1", "Consumer", "S1", None),
        (3, "A", "C2", "Corporate", "S2", ""),
        (4, "A", None, None, None, None),
        (5, "B", "C3", None, "S3", None),
        (5, "B", "C3", None, "S3", None),
        (6, "B", "C4", None, "S3", None),
        (7, "B", None, None, None, None),
        (8, None, None, None, None, "West"),
    ]
    lines = edge_lines(spark).limit(0).unionByName(spark.createDataFrame(rows, names), allowMissingColumns=True)
    found = {row["row_id"]: row for row in fill_missing_fields(lines).collect()}
    values = {n: (row["customer_id"], row["segment"], row["state"], row["region"], row["filled_columns"]) for n, row in found.items()}
    assert values == {
        1: ("C1", "Consumer", "S1", "East", ["segment"]),
        2: ("C1", "Consumer", "S1", "East", ["region"]),
        3: ("C2", "Corporate", "S2", "", []),
        4: ("C1", "Consumer", "S1", "East", ["customer_id", "segment", "state", "region"]),
        5: ("C3", None, "S3", None, []),
        6: ("C4", None, "S3", None, []),
        7: (None, None, "S3", None, ["state"]),
        8: (None, None, None, "West", []),
    }
    assert fill_missing_fields(lines.limit(0)).count() == 0


def test_filling_twice_changes_nothing(spark, odd):
    path = scratch_path(spark, "filled")
    lines = order_lines(spark, odd)
    fill_missing_fields(lines).write.parquet(path)
    once = spark.read.parquet(path)
    assert once.count() == lines.count() and not once.where("size(filled_columns) > 0").isEmpty()
    twice = fill_missing_fields(once.select(*ORDER_LINE_COLUMNS))
    assert twice.where("size(filled_columns) > 0").isEmpty()
