"""Runnable jobs: each reads the tables in a folder and returns its result.

Every job takes a SparkSession and the folder that holds the Parquet tables
(``order_lines.parquet``, ``order_feed.parquet``, ``line_corrections.parquet``,
``growth_targets.parquet``). Jobs whose purpose is to store a table write it
to a fresh folder under the session's checkpoint folder and return the table
as read back, so the result is what a later reader will see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderscope.plans import (
    completion,
    cube,
    customers,
    forecast,
    history,
    kpis,
    maintenance,
    markets,
    products,
    publishing,
    quality,
    recommendations,
    reports,
    shipping,
    sketches,
    standardize,
    star_schema,
    trends,
)
from orderscope.session import output_path, scratch_path
from orderscope.sources import feed as feed_source
from orderscope.sources import tables
from orderscope.sources.sinks import read_table, replace_table
from orderscope.streaming import feed as feed_stream
from orderscope.streaming import live_tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_lines(spark, folder)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    replace_table(df, path)
    return read_table(spark, path)


# Sources and sinks


def scan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_order_lines(spark, tables.table_path(folder, "order_lines"))


def conform_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    typed = feed_source.conform_order_feed(tables.order_feed(spark, folder))
    return _stored(spark, typed, "conformed_feed")


def _published(spark: SparkSession, lines: DataFrame, name: str, folder: str) -> DataFrame:
    """``lines`` as the application's own table, of which a later run writes only the months that changed."""
    path = output_path(spark, name, folder)
    publishing.publish_changed_months(lines, path)
    return publishing.published_lines(spark, path)


def load_order_feed_incremental(spark: SparkSession, folder: str) -> DataFrame:
    loaded = maintenance.upsert_feed(_lines(spark, folder), tables.order_feed(spark, folder))
    return _published(spark, loaded, "order_lines_loaded", folder)


def apply_line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    corrected = maintenance.apply_line_corrections(_lines(spark, folder), tables.line_corrections(spark, folder))
    return _published(spark, corrected, "order_lines_corrected", folder)


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    feed, corrections = tables.order_feed(spark, folder), tables.line_corrections(spark, folder)
    return _stored(spark, history.order_line_history(_lines(spark, folder), feed, corrections), "order_line_history")


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, quality.validate_order_lines(_lines(spark, folder)), "order_line_report")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "checked_order_lines")
    quality.write_checked_lines(_lines(spark, folder), path)
    return quality.quarantined_lines(spark, path)


def dedup_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, maintenance.dedup_order_lines(_lines(spark, folder)), "order_lines_deduplicated")


def write_order_lines_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    path = output_path(spark, "order_lines_by_month", folder)
    lines = _lines(spark, folder)
    maintenance.write_partitioned_by_month(lines, path)
    return maintenance.read_partitioned_by_month(path, spark)


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_tables(_lines(spark, folder), output_path(spark, "dashboard", folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    path = output_path(spark, "dashboard_cube", folder)
    replace_table(cube.dashboard_cube(_lines(spark, folder)), path)
    return read_table(spark, path)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return history.revenue_restatement(_lines(spark, folder), tables.line_corrections(spark, folder))


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.analysis_report(_lines(spark, folder), output_path(spark, "analysis_report", folder))


def refresh_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean table in the application's own folder and return it as read back."""
    clean, quarantine = [output_path(spark, f"published_lines/{kind}", folder) for kind in ("clean", "quarantine")]
    feed, corrections = tables.order_feed(spark, folder), tables.line_corrections(spark, folder)
    publishing.refresh_order_lines(_lines(spark, folder), feed, corrections, clean, quarantine)
    return publishing.published_lines(spark, clean)


def standardize_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, standardize.standardize_order_lines(_lines(spark, folder)), "order_lines_standardized")


def fill_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, completion.fill_missing_fields(_lines(spark, folder)), "order_lines_filled")


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return star_schema.build_star_schema(_lines(spark, folder), output_path(spark, "star_schema", folder))


# Streaming: each job takes the export files of the feed table from the start into a new table.


def _landing(folder: str) -> str:
    """The feed table, which may be one file or a folder of files; a stream takes a file only by a pattern."""
    path = tables.table_path(folder, "order_feed")
    return f"{path[:-1]}[{path[-1]}]"


def _refreshed(spark: SparkSession, folder: str, refresh: Callable[..., None]) -> str:
    output = scratch_path(spark, "live_table")
    refresh(spark, _landing(folder), output, scratch_path(spark, "feed_progress"))
    return output


def streaming_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.ingested_lines(spark, _refreshed(spark, folder, feed_stream.run_feed_ingest))


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, _refreshed(spark, folder, live_tables.refresh_monthly_revenue)).orderBy("sales_month")


def streaming_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, _refreshed(spark, folder, live_tables.refresh_region_kpis)).orderBy("region")


def streaming_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return live_tables.late_lines(spark, _refreshed(spark, folder, live_tables.refresh_late_lines))


def streaming_shipping_monitor(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, _refreshed(spark, folder, live_tables.refresh_shipping_monitor))
    return table.orderBy("ship_week", "ship_mode")


# Data quality


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dataset_overview(_lines(spark, folder))


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_values(_lines(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicates(_lines(spark, folder))


def shipping_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shipping_time_stats(_lines(spark, folder))


def invalid_ship_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_ship_dates(_lines(spark, folder))


def sales_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_distribution(_lines(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_lines(spark, folder))


def dimension_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_value_counts(_lines(spark, folder))


def customer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_name_conflicts(_lines(spark, folder))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_name_conflicts(_lines(spark, folder))


def orphan_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_corrections(tables.line_corrections(spark, folder), _lines(spark, folder))


def feed_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.feed_load_reconciliation(tables.order_feed(spark, folder), _lines(spark, folder))


def feed_lateness_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.feed_lateness_by_file(tables.order_feed(spark, folder))


def line_sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.line_sales_outliers(_lines(spark, folder))


# Business KPIs and time


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.executive_kpis(_lines(spark, folder))


def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.purchase_frequency(_lines(spark, folder))


def annual_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.annual_sales(_lines(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_sales(_lines(spark, folder))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_seasonality(_lines(spark, folder))


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yoy_growth(_lines(spark, folder))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.running_revenue(_lines(spark, folder))


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.quarterly_sales(_lines(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.month_over_month_growth(_lines(spark, folder))


def moving_average_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.moving_average_revenue(_lines(spark, folder))


def year_to_date_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.year_to_date_revenue(_lines(spark, folder))


def seasonal_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.seasonal_trend_forecast(_lines(spark, folder))


# Geography and segments


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return markets.sales_by_region(_lines(spark, folder))


def state_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    return markets.state_rank_in_region(_lines(spark, folder))


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return markets.sales_by_segment(_lines(spark, folder))


def region_state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return markets.region_state_rollup(_lines(spark, folder))


def state_share_of_region(spark: SparkSession, folder: str) -> DataFrame:
    return markets.state_share_of_region(_lines(spark, folder))


def category_rank_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return markets.category_rank_by_region(_lines(spark, folder))


def region_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return markets.region_month_revenue(_lines(spark, folder))


def yoy_growth_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return markets.yoy_growth_by_region(_lines(spark, folder))


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return markets.target_attainment(_lines(spark, folder), tables.growth_targets(spark, folder))


def ship_mode_mix_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return markets.ship_mode_mix_by_segment(_lines(spark, folder))


# Products


def product_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_lifecycle(_lines(spark, folder))


def sales_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    return products.sales_by_subcategory(_lines(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_share(_lines(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products(_lines(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_category(_lines(spark, folder))


def low_performing_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.low_performing_products(_lines(spark, folder))


def category_subcategory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_subcategory_rollup(_lines(spark, folder))


def top_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_region(_lines(spark, folder))


def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_pareto(_lines(spark, folder))


def monthly_seasonality_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.monthly_seasonality_by_category(_lines(spark, folder))


def yoy_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.yoy_growth_by_category(_lines(spark, folder))


def subcategory_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.subcategory_pairs(_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.product_recommendations(_lines(spark, folder))


# Customers


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers(_lines(spark, folder))


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_segments(_lines(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.revenue_concentration(_lines(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_history(_lines(spark, folder))


def top_customers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_per_region(_lines(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(_lines(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_lines(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_lines(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_rate(_lines(spark, folder))


def customer_decile_curve(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_decile_curve(_lines(spark, folder))



def customer_tenure_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_tenure_value(_lines(spark, folder))


def customer_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segment_migration(_lines(spark, folder))


def customer_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_revenue_bridge(_lines(spark, folder))

# Shipping and orders


def shipping_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.shipping_by_mode(_lines(spark, folder))


def shipping_speed_groups(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.shipping_speed_groups(_lines(spark, folder))


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.order_value_bands(_lines(spark, folder))


def order_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.order_size_stats(_lines(spark, folder))


def split_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.split_shipments(_lines(spark, folder))


def shipping_delay_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.shipping_delay_by_region(_lines(spark, folder))


# Sketches


def exact_median_line_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.exact_median_line_sales(_lines(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(_lines(spark, folder))


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_sales_quantiles_by_category(_lines(spark, folder))


def approx_shipping_days_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_shipping_days_percentiles(_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(_lines(spark, folder))
