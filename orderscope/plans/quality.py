"""Data-quality audits of the order lines.

These report on the table as stored: repeated rows count each time and no
value is repaired. Every audit is one pass of built-in aggregates; the ones
that compare whole rows group on all 18 columns, which Spark does with a
map-side partial aggregation, so a row repeated millions of times collapses
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from orderscope.functions import mean_of, money, shipping_days
from orderscope.functions.sqltext import sql_money, sql_ratio
from orderscope.operators.joins import attach_scalars, ids_present, join_lookup
from orderscope.session import session_settings
from orderscope.sources.schema import DIMENSION_COLUMNS, ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA

_AUDITED = [
    ("missing_order_ids", "order_id"),
    ("missing_order_dates", "order_date"),
    ("missing_customer_ids", "customer_id"),
    ("missing_product_ids", "product_id"),
    ("missing_regions", "region"),
    ("missing_postal_codes", "postal_code"),
    ("missing_sales_values", "sales"),
]


def _overview() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def dataset_overview(lines: DataFrame) -> DataFrame:
    """Row count and order-date span; one row even on an empty table."""
    return lines.agg(*_overview())


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS total_rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_lines
"""


def _missing_counts() -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(name) for name, c in _AUDITED]


def missing_values(lines: DataFrame) -> DataFrame:
    """NULL counts of seven key fields. Empty strings are values, not gaps."""
    return lines.agg(*_missing_counts())


MISSING_VALUES_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {name}" for name, c in _AUDITED
) + " FROM order_lines"


def _repeated_rows(lines: DataFrame) -> DataFrame:
    """Full rows stored more than once, with ``duplicate_count``, in no order.

    Few rows are copies, so rows are first counted by a 128-bit hash, which shuffles 16
    bytes a row instead of 18 columns. Only rows whose hash repeats are grouped in full, so
    two different rows with one hash stay apart. The repeated hashes are broadcast where
    they are small enough; otherwise the rows meet them in a shuffle.
    """
    hashes = [F.xxhash64(*ORDER_LINE_COLUMNS), F.xxhash64(F.lit("second"), *ORDER_LINE_COLUMNS)]
    names = ["_hash", "_second_hash"]
    hashed = lines.select(*ORDER_LINE_COLUMNS, *[h.alias(name) for h, name in zip(hashes, names, strict=True)])
    repeated = hashed.groupBy(*names).count().where(F.col("count") > 1).select(*names)
    return (
        join_lookup(hashed, repeated, names, "left_semi")
        .groupBy(*ORDER_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def exact_duplicates(lines: DataFrame) -> DataFrame:
    """Full rows (all 18 columns, NULL equal to NULL) stored more than once,
    with the number of stored copies, most copies first."""
    return _repeated_rows(lines).orderBy(
        F.desc("duplicate_count"), *[F.asc_nulls_first(c) for c in ORDER_LINE_COLUMNS]
    )


EXACT_DUPLICATES_SQL = f"""
SELECT {", ".join(ORDER_LINE_COLUMNS)}, count(*) AS duplicate_count
FROM order_lines
GROUP BY ALL
HAVING count(*) > 1
"""


def _shipping_times() -> list[Column]:
    days = shipping_days()
    return [
        F.min(days).alias("minimum_shipping_days"),
        F.max(days).alias("maximum_shipping_days"),
        mean_of(F.sum(days), F.count(days)).alias("average_shipping_days"),
    ]


def shipping_time_stats(lines: DataFrame) -> DataFrame:
    """Min, max and exact mean of signed order-to-ship days over lines."""
    return lines.agg(*_shipping_times())


SHIPPING_TIME_STATS_SQL = f"""
SELECT CAST(min(d) AS INT) AS minimum_shipping_days, CAST(max(d) AS INT) AS maximum_shipping_days,
       {sql_ratio("sum(d)", "count(d)")} AS average_shipping_days
FROM (SELECT date_diff('day', order_date, ship_date) AS d FROM order_lines)
"""


def invalid_ship_dates(lines: DataFrame) -> DataFrame:
    """Lines shipped strictly before they were ordered, most negative gap first."""
    return (
        lines.where(F.col("ship_date") < F.col("order_date"))
        .select("order_id", "order_date", "ship_date", shipping_days().alias("shipping_days"))
        .orderBy("shipping_days", F.asc_nulls_first("order_id"), "order_date")
    )


INVALID_SHIP_DATES_SQL = """
SELECT order_id, order_date, ship_date, CAST(date_diff('day', order_date, ship_date) AS INT) AS shipping_days
FROM order_lines WHERE ship_date < order_date
"""


def _distribution(accuracy: int = 10000) -> list[Column]:
    s = F.col("sales")
    return [
        money(F.min(s)).alias("minimum_line_sales"),
        money(F.max(s)).alias("maximum_line_sales"),
        mean_of(F.sum(s), F.count(s)).alias("average_line_sales"),
        money(F.percentile_approx(s, 0.5, accuracy)).alias("approximate_median_line_sales"),
    ]


def sales_distribution(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact min, max and mean of line sales and an approximate median.

    The median comes from Spark's mergeable quantile sketch: it is a value of
    the data whose rank is within n/accuracy of n/2.
    """
    return lines.agg(*_distribution(accuracy))


def one_row_audits(lines: DataFrame) -> DataFrame:
    """The columns of :func:`dataset_overview`, :func:`missing_values`, :func:`shipping_time_stats`
    and :func:`sales_distribution` side by side, from a single pass."""
    return lines.agg(*_overview(), *_missing_counts(), *_shipping_times(), *_distribution())


# Stated with the exact lower median, which meets the rank tolerance.
SALES_DISTRIBUTION_SQL = f"""
SELECT {sql_money("min(sales)")} AS minimum_line_sales, {sql_money("max(sales)")} AS maximum_line_sales,
       {sql_ratio("sum(sales)", "count(sales)")} AS average_line_sales,
       {sql_money("quantile_disc(sales, 0.5)")} AS approximate_median_line_sales
FROM order_lines
"""


def column_profile(lines: DataFrame) -> DataFrame:
    """NULL count and exact distinct count of every column, 18 rows.

    The columns are unpivoted to (column_name, value) pairs and grouped once,
    so one shuffle serves all eighteen distinct counts and the map side
    collapses repeated values before it.
    """
    as_text = lines.select(*[F.col(c).cast("string").alias(c) for c in ORDER_LINE_COLUMNS])
    pairs = as_text.unpivot([], ORDER_LINE_COLUMNS, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # An empty table still has its eighteen columns, each with this row of no occurrences.
    names = lines.sparkSession.createDataFrame([(c, None, 0) for c in ORDER_LINE_COLUMNS], per_value.schema)
    return (
        per_value.unionByName(names)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum("n").cast("long").alias("row_count"),
        )
        .orderBy("column_name")
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count, count(*) AS row_count FROM order_lines"
    for c in ORDER_LINE_COLUMNS
)


def _normalized(value):
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))


def dimension_value_counts(lines: DataFrame) -> DataFrame:
    """Every stored value of the descriptive columns with its line count and
    the number of stored variants sharing its trimmed, lower-cased form."""
    pairs = lines.select(*DIMENSION_COLUMNS).unpivot([], DIMENSION_COLUMNS, "column_name", "value")
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("line_count"))
    normalized = counted.withColumn("normalized_value", _normalized(F.col("value")))
    same_form = Window.partitionBy("column_name", "normalized_value")
    return normalized.select(
        "column_name",
        "value",
        "normalized_value",
        "line_count",
        F.count(F.lit(1)).over(same_form).alias("variant_count"),
    ).orderBy("column_name", F.asc_nulls_first("value"))


DIMENSION_VALUE_COUNTS_SQL = """
WITH pairs AS (
""" + " UNION ALL ".join(
    f"  SELECT '{c}' AS column_name, {c} AS value FROM order_lines" for c in DIMENSION_COLUMNS
) + """
), counted AS (
  SELECT column_name, value, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normalized_value,
         count(*) AS line_count
  FROM pairs GROUP BY column_name, value
)
SELECT column_name, value, normalized_value, line_count,
       count(*) OVER (PARTITION BY column_name, normalized_value) AS variant_count
FROM counted
"""


def customer_name_conflicts(lines: DataFrame) -> DataFrame:
    """Customer ids carrying more than one distinct name or segment."""
    grouped = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("customer_name")).alias("names"),
        F.collect_set("segment").alias("_segments"),
    )
    return (
        grouped.select(
            "customer_id",
            F.size("names").cast("long").alias("name_count"),
            F.size("_segments").cast("long").alias("segment_count"),
            "names",
        )
        .where((F.col("name_count") > 1) | (F.col("segment_count") > 1))
        .orderBy("customer_id")
    )


CUSTOMER_NAME_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT customer_name) AS name_count, count(DISTINCT segment) AS segment_count,
       list_sort(list_distinct(list(customer_name) FILTER (WHERE customer_name IS NOT NULL))) AS names
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT segment) > 1
"""


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids carrying more than one name or (category, sub-category)."""
    both = F.col("category").isNotNull() & F.col("sub_category").isNotNull()
    grouped = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sort_array(F.collect_set("product_name")).alias("names"),
        F.collect_set(F.when(both, F.struct("category", "sub_category"))).alias("_classes"),
    )
    return (
        grouped.select(
            "product_id",
            F.size("names").cast("long").alias("name_count"),
            F.size("_classes").cast("long").alias("class_count"),
            "names",
        )
        .where((F.col("name_count") > 1) | (F.col("class_count") > 1))
        .orderBy("product_id")
    )


PRODUCT_NAME_CONFLICTS_SQL = """
SELECT product_id, count(DISTINCT product_name) AS name_count,
       count(DISTINCT CASE WHEN category IS NOT NULL AND sub_category IS NOT NULL
                           THEN category || chr(1) || sub_category END) AS class_count,
       list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))) AS names
FROM order_lines WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING name_count > 1 OR class_count > 1
"""


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """One-row quality report: size, date span, gaps, duplicates and shipping days.

    One pass of plain aggregates, and the search for repeated rows. Both end in one
    row, attached side by side.
    """
    basics = lines.agg(
        *_overview(),
        *_missing_counts(),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("invalid_ship_date_lines"),
        *_shipping_times(),
    )
    dups = _repeated_rows(lines).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum("duplicate_count"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )
    joined = attach_scalars(basics, dups)
    return joined.select(
        "total_rows",
        "first_order_date",
        "last_order_date",
        *[name for name, _ in _AUDITED],
        "duplicate_groups",
        "duplicate_rows",
        "invalid_ship_date_lines",
        "minimum_shipping_days",
        "maximum_shipping_days",
        "average_shipping_days",
    )


VALIDATE_ORDER_LINES_SQL = f"""
WITH dup AS (
  SELECT count(*) AS duplicate_groups, CAST(coalesce(sum(c), 0) AS BIGINT) AS duplicate_rows
  FROM (SELECT {", ".join(ORDER_LINE_COLUMNS)}, count(*) AS c FROM order_lines GROUP BY ALL HAVING count(*) > 1)
),
b AS (
  SELECT count(*) AS total_rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {name}" for name, c in _AUDITED)},
  count(*) FILTER (WHERE ship_date < order_date) AS invalid_ship_date_lines,
  CAST(min(date_diff('day', order_date, ship_date)) AS INT) AS minimum_shipping_days,
  CAST(max(date_diff('day', order_date, ship_date)) AS INT) AS maximum_shipping_days,
  {sql_ratio("sum(date_diff('day', order_date, ship_date))", "count(date_diff('day', order_date, ship_date))")}
    AS average_shipping_days
  FROM order_lines
)
SELECT total_rows, first_order_date, last_order_date,
  {", ".join(name for name, _ in _AUDITED)}, duplicate_groups, duplicate_rows, invalid_ship_date_lines,
  minimum_shipping_days, maximum_shipping_days, average_shipping_days
FROM b, dup
"""

def _reasons():
    """Validation rules as (reason, failing test), in the order they are listed."""
    return [
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_order_date", F.col("order_date").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_region", F.col("region").isNull()),
        ("missing_postal_code", F.col("postal_code").isNull()),
        ("missing_sales", F.col("sales").isNull()),
        ("ship_before_order", F.coalesce(F.col("ship_date") < F.col("order_date"), F.lit(False))),
    ]


def with_failure_reasons(lines: DataFrame) -> DataFrame:
    """Each line with ``reasons``: the validation rules it breaks, in rule order."""
    reasons = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in _reasons()]), lambda r: r.isNotNull()
    )
    return lines.withColumn("reasons", reasons)


def write_checked_lines(lines: DataFrame, path: str) -> None:
    """Write every line once, clean and failing lines in folders of their own.

    One pass over the lines writes both; :func:`clean_lines` and
    :func:`quarantined_lines` read only their own folder. Each task keeps a file open in
    either folder, so it needs not sort its lines by folder first.
    """
    checked = with_failure_reasons(lines).withColumn("quarantined", F.size("reasons") > 0)
    with session_settings(lines.sparkSession, spark__sql__maxConcurrentOutputFileWriters="2"):
        checked.write.mode("overwrite").partitionBy("quarantined").parquet(path)


def _checked_lines(spark: SparkSession, path: str) -> DataFrame:
    columns = [*ORDER_LINE_SCHEMA.fields, StructField("reasons", ArrayType(StringType()))]
    return spark.read.schema(StructType([*columns, StructField("quarantined", BooleanType())])).parquet(path)


def clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that passed every rule, unchanged."""
    return _checked_lines(spark, path).where("NOT quarantined").select(*ORDER_LINE_COLUMNS)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The failing lines with the rules each one breaks."""
    return _checked_lines(spark, path).where("quarantined").select(*ORDER_LINE_COLUMNS, "reasons")


QUARANTINE_BAD_LINES_SQL = f"""
SELECT {", ".join(ORDER_LINE_COLUMNS)}, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
    CASE WHEN region IS NULL THEN 'missing_region' END,
    CASE WHEN postal_code IS NULL THEN 'missing_postal_code' END,
    CASE WHEN sales IS NULL THEN 'missing_sales' END,
    CASE WHEN ship_date < order_date THEN 'ship_before_order' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines)
WHERE len(reasons) > 0
"""


def orphan_corrections(corrections: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct correction rows whose row_id matches no order line.

    Only the corrected ids are looked up in the line table, so the lines'
    row_id column is scanned, not shuffled, when the log fits a broadcast.
    """
    corrections = corrections.select("change_id", "row_id", "changed_at", "change_type").distinct()
    known = ids_present(lines, corrections, "row_id")
    return (
        corrections.join(known, "row_id", "left_anti")
        .select("change_id", "row_id", "changed_at", "change_type")
        .orderBy("change_id")
    )


ORPHAN_CORRECTIONS_SQL = """
SELECT DISTINCT change_id, row_id, changed_at, change_type FROM line_corrections c
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.row_id = c.row_id)
"""


def line_sales_outliers(lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Lines whose sales lie more than ``threshold`` population standard
    deviations from their sub-category mean.

    The per-sub-category statistics are one small aggregate; it is joined back
    to the lines as a size-checked broadcast, so the line table is never
    shuffled by its (few, skewed) sub-category keys.
    """
    valued = lines.where(F.col("sales").isNotNull())
    stats = valued.groupBy("sub_category").agg(
        F.sum("sales").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.stddev_pop(F.col("sales").cast("double")).alias("_sd"),
    )
    stats = stats.select(
        "sub_category",
        (F.col("_sum") / F.col("_n")).alias("_mean"),
        mean_of(F.col("_sum"), F.col("_n")).alias("category_mean"),
        "_sd",
    ).where(F.col("_sd") > 0)
    stats = stats.withColumnRenamed("sub_category", "_group")
    # NULL sub-categories form one group, so the keys match NULL-safely.
    joined = join_lookup(
        valued.select("row_id", "order_id", "sub_category", "sales"),
        stats,
        on=F.col("sub_category").eqNullSafe(F.col("_group")),
    )
    deviation = F.col("sales").cast("double") - F.col("_mean").cast("double")
    return joined.where(F.abs(deviation) > F.lit(threshold) * F.col("_sd")).select(
        "row_id",
        "order_id",
        "sub_category",
        "sales",
        "category_mean",
        (deviation / F.col("_sd")).alias("z_score"),
    )


LINE_SALES_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT sub_category, sum(sales) AS s, count(*) AS n, stddev_pop(CAST(sales AS DOUBLE)) AS sd
  FROM order_lines WHERE sales IS NOT NULL GROUP BY sub_category
)
SELECT l.row_id, l.order_id, l.sub_category, l.sales, {sql_ratio("s.s", "s.n")} AS category_mean,
       (CAST(l.sales AS DOUBLE) - CAST(s.s AS DOUBLE) / s.n) / s.sd AS z_score
FROM order_lines l JOIN s ON l.sub_category IS NOT DISTINCT FROM s.sub_category
WHERE l.sales IS NOT NULL AND s.sd > 0
  AND abs(CAST(l.sales AS DOUBLE) - CAST(s.s AS DOUBLE) / s.n) > 3 * s.sd
"""
