"""Earlier states of order lines, and the figures that are kept ready for the dashboard."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscope.plans import cube, history, kpis, publishing
from orderscope.sources import tables
from orderscope.sources.schema import CORRECTION_SCHEMA, FEED_SCHEMA, ORDER_LINE_COLUMNS
from tests.edge_rows import edge_lines

NOON = dt.datetime(2024, 12, 1, 12)


def _feed_line(hours, **values):
    row = dict.fromkeys([field.name for field in FEED_SCHEMA.fields]) | {"source_file": "a.csv", "received_at": _at(hours)} | values
    return tuple(row[field.name] for field in FEED_SCHEMA.fields)


def _at(hours):
    return NOON + dt.timedelta(hours=hours)


def test_states_of_a_line_worked_by_hand(spark):
    # Made-up events: line 1 changes twice, is deleted and comes back; line 2 gets a correction without effect; line 50 is new.
    corrections = [
        (1, 1, _at(1), "update", Decimal(5), None, None, None),
        (1, 1, _at(1), "update", Decimal(5), None, None, None),
        (2, 1, _at(2), "UPDATE", None, None, "Sea", None),
        (3, 1, _at(3), "delete", None, None, None, None),
        (4, 2, _at(3), "update", Decimal(2000), None, None, None),
        (5, 50, _at(1), "update", Decimal(1), None, None, None),
        (6, 99, _at(1), "update", Decimal(1), None, None, None),
    ]
    feed = [_feed_line(4, row_id="1", sales="7"), _feed_line(6, row_id="1", sales="7"), _feed_line(2, row_id="50", sales="8"), _feed_line(1, row_id="x")]
    found = history.order_line_history(
        edge_lines(spark), spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(corrections, CORRECTION_SCHEMA)
    )
    assert found.columns == [*ORDER_LINE_COLUMNS, "valid_from", "valid_to"]
    rows = found.orderBy("row_id", F.asc_nulls_first("valid_from")).collect()
    states = [(row["row_id"], row["sales"], row["ship_mode"], row["valid_from"], row["valid_to"]) for row in rows]
    assert states[:5] == [
        (1, 3000, "Air", None, _at(1)),
        (1, 5, "Air", _at(1), _at(2)),
        (1, 3000, "Sea", _at(2), _at(3)),
        (1, 7, None, _at(4), None),
        (2, 2000, "Road", None, None),
    ]
    assert states[-1] == (50, 8, None, _at(2), None) and len(states) == 3 + 11 + 1


@pytest.mark.parametrize("moment", [None, "2024-11-10 00:00:00", "2024-12-20 12:00:00"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_repeats_the_table_of_any_moment(spark, request, folder, moment):
    path = request.getfixturevalue(folder)
    lines = tables.order_lines(spark, path)
    feed, corrections = tables.order_feed(spark, path), tables.line_corrections(spark, path)
    found = history.order_line_history(lines, feed, corrections)
    until = F.lit(moment or "2100-01-01 00:00:00").cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= until)
    then = found.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > until))).select(*ORDER_LINE_COLUMNS)
    want = publishing.current_lines(lines, feed.where(F.col("received_at") <= until), corrections.where(F.col("changed_at") <= until))
    assert then.count() == want.count()
    assert then.exceptAll(want).isEmpty()


def test_the_cube_agrees_with_the_headline_figures(spark):
    lines = edge_lines(spark)
    found = cube.dashboard_cube(lines).collect()
    assert len({row[:6] for row in found}) == len(found)
    assert [row[6:] for row in found if row["fixed_filters"] == ""] == [tuple(kpis.executive_kpis(lines).first())]
    (west,) = [row for row in found if row["fixed_filters"] == "region,segment" and row[3:5] == ("West", "Consumer")]
    assert west[6:] == tuple(kpis.executive_kpis(lines.where("region = 'West' AND segment = 'Consumer'")).first())
    assert len([row for row in found if row["fixed_filters"] == "region"]) == 3  # East, West and no region
    assert cube.dashboard_cube(lines.limit(0)).count() == 0


def test_restatement_of_an_empty_table(spark):
    assert history.revenue_restatement(edge_lines(spark).limit(0), spark.createDataFrame([], CORRECTION_SCHEMA)).count() == 0
