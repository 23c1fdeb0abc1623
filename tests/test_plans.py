"""Physical plans keep the properties the jobs are built for."""

import pytest
from pyspark.sql import functions as F

from orderscope import jobs
from orderscope.operators.ranking import positioned
from orderscope.operators.selection import in_range
from orderscope.plans import completion, cube, maintenance, products, quality, shipping, star_schema
from orderscope.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PLAIN_JOBS = [
    "sales_by_region",
    "executive_kpis",
    "monthly_sales",
    "top_products",
    "top_products_per_category",
    "customer_history",
    "shipping_by_mode",
    "subcategory_pairs",
    "column_profile",
    "apply_line_corrections",
    "feed_load_reconciliation",
]


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_global_top_n_does_not_sort_everything(spark, small):
    plan = _plan(products.top_products(tables.order_lines(spark, small)))
    assert "TakeOrderedAndProject" in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, small):
    plan = _plan(products.top_products_per_category(tables.order_lines(spark, small)))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.sales_by_region(spark, small))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    schema = read.split("ReadSchema:")[1]
    for column in ("region", "order_id", "customer_id", "sales"):
        assert column in schema
    for column in ("product_name", "customer_name", "postal_code", "ship_date"):
        assert column not in schema


def test_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.split_shipments(spark, small))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_outlier_statistics_are_broadcast(spark, small):
    plan = _plan(quality.line_sales_outliers(tables.order_lines(spark, small)))
    assert "BroadcastHashJoin" in plan


def test_ranges_of_the_median_search_reach_the_scan(spark, small):
    lines = tables.order_lines(spark, small)
    plan = _plan(in_range(lines, "sales", 10_000, 123_456_789, scale=4).select("sales"))
    seen = plan.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(sales,1.0000)" in seen and "LessThanOrEqual(sales,12345.6789)" in seen


def test_running_sums_keep_one_range_to_a_task(spark, small):
    sales = tables.order_lines(spark, small).groupBy("product_id").agg(F.sum("sales").alias("total"))
    plan = _plan(positioned(sales, [F.desc("total"), F.asc("product_id")], running=["total"], num_partitions=7))
    assert "REPARTITION_BY_NUM" in plan


def test_cube_does_not_shuffle_a_line_once_per_slice(spark, small):
    plan = _plan(cube.dashboard_cube(tables.order_lines(spark, small)))
    assert "Expand" not in plan


@pytest.mark.parametrize("dimension", [star_schema.dim_customer, star_schema.dim_product])
def test_dimensions_do_not_sort_the_lines(spark, small, dimension):
    below_the_first_shuffle = _plan(dimension(tables.order_lines(spark, small))).rsplit("Exchange", 1)[1]
    assert "HashAggregate" in below_the_first_shuffle and "Sort" not in below_the_first_shuffle


def test_dedup_leaves_single_lines_where_they_are(spark, small):
    plan = maintenance.dedup_order_lines(tables.order_lines(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    single, several = plan.split("Aggregate")[0], plan.split("Aggregate")[1:]
    assert "Union" in single and "isnull(_repeated" in single and len(several) == 1


def test_split_shipments_take_each_line_once(spark, small):
    assert "Expand" not in _plan(shipping.split_shipments(tables.order_lines(spark, small)))


def test_lines_that_lack_nothing_are_not_joined(spark, small):
    plan = _plan(completion.fill_missing_fields(tables.order_lines(spark, small)))
    assert "Union" in plan and plan.count("Join") == 1
