"""Jobs that store tables: reruns replace, loads are idempotent, reports read back."""

import re

import pytest
from pyspark.sql import functions as F

from orderscope import jobs
from orderscope.plans import history, maintenance, products, reports, trends
from orderscope.session import scratch_path, session_settings
from orderscope.sources import tables
from orderscope.sources.schema import ORDER_LINE_COLUMNS
from tests.edge_rows import edge_lines


def test_partitioned_write_replaces_on_rerun(spark, small):
    lines = tables.order_lines(spark, small)
    path = scratch_path(spark, "by-month-test")
    maintenance.write_partitioned_by_month(lines, path)
    maintenance.write_partitioned_by_month(lines, path)
    back = maintenance.read_partitioned_by_month(path, spark)
    assert back.count() == lines.count()
    assert back.where(F.col("order_date").isNull()).count() == back.where(F.col("order_year").isNull()).count()
    mismatched = back.where(
        F.col("order_date").isNotNull()
        & ((F.year("order_date") != F.col("order_year")) | (F.month("order_date") != F.col("order_month")))
    )
    assert mismatched.count() == 0
    assert back.select(*ORDER_LINE_COLUMNS).exceptAll(lines).count() == 0


def test_loading_the_feed_twice_changes_nothing(spark, small):
    lines = tables.order_lines(spark, small)
    feed = tables.order_feed(spark, small)
    once = maintenance.upsert_feed(lines, feed)
    twice = maintenance.upsert_feed(once, feed)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedup_keeps_one_copy_of_each_row(spark, odd):
    lines = tables.order_lines(spark, odd)
    dedup = maintenance.dedup_order_lines(lines)
    assert dedup.count() == lines.distinct().count()
    assert lines.exceptAll(dedup).distinct().count() == 0 or lines.subtract(dedup).count() == 0


def test_quarantine_split_covers_every_row(spark, odd):
    from orderscope.plans import quality

    lines = tables.order_lines(spark, odd)
    path = scratch_path(spark, "checked-test")
    quality.write_checked_lines(lines, path)
    clean, bad = quality.clean_lines(spark, path), quality.quarantined_lines(spark, path)
    together = clean.unionByName(bad.drop("reasons"))
    assert together.exceptAll(lines).isEmpty() and lines.exceptAll(together).isEmpty()
    assert bad.where(F.size("reasons") == 0).count() == 0


@pytest.mark.parametrize("kind, analysis", [("orders", trends.annual_sales), ("products", products.top_products)])
def test_orders_are_counted_without_shuffling_them_again(spark, kind, analysis):
    lines = edge_lines(spark)
    with reports.totals_by_order(lines, kind, 5) as totals:
        found = analysis(totals)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan and not re.search(r"hashpartitioning\([^)]*order_id", plan)
        assert found.collect() == analysis(lines).collect()
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("report_")]


def test_dashboard_tables_sum_written_revenue(spark, small):
    out = {r["panel"]: (r["row_count"], r["revenue"]) for r in jobs.dashboard_tables(spark, small).collect()}
    assert set(out) == {p for p, *_ in reports.DASHBOARD_PANELS}
    lines = tables.order_lines(spark, small)
    (kpi,) = reports.DASHBOARD_PANELS[0][2](lines).collect()
    assert out["executive_kpis"] == (1, kpi["total_revenue"])


def test_order_lines_are_read_by_table_name(spark, small):
    lines = tables.order_lines(spark, small)
    lines.withColumn("loaded_by", F.lit("x")).createOrReplaceTempView("stored_order_lines")
    named = tables.scan_order_lines(spark, "stored_order_lines")
    assert named.schema == lines.schema and named.exceptAll(lines).isEmpty() and named.count() == lines.count()


def test_stored_lines_are_not_shuffled_for_many_changes(spark, small, capsys):
    lines, feed, corrections = [read(spark, small) for read in (tables.order_lines, tables.order_feed, tables.line_corrections)]
    with session_settings(spark, spark__sql__autoBroadcastJoinThreshold="-1"):
        maintenance.upsert_feed(lines, feed).explain()
        history.order_line_history(lines, feed, corrections).explain()
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") >= 2 and "SortMergeJoin [row_id" not in plans and "SortMergeJoin [_block" not in plans
