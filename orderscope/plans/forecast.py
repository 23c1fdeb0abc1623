"""Revenue forecast from a linear trend plus calendar-month effects.

Monthly revenue over the whole span (empty months at 0) is fitted by
ordinary least squares, y = a + b t + s(month), with January as the base
month, using Spark ML's normal-equation solver: each task adds its rows to
the Gram matrix and only that small matrix is solved. The next twelve
months are then scored with the fitted model.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions import month_start
from orderscope.operators.calendar import month_spine

MIN_MONTHS = 24
HORIZON = 12
_EFFECT_MONTHS = list(range(2, 13))


def _features(df: DataFrame, first: str, month: str) -> DataFrame:
    t = F.months_between(F.col(month), F.col(first)).cast("double")
    cal = F.month(F.col(month))
    return df.select(
        "*",
        t.alias("t"),
        *[F.when(cal == m, 1.0).otherwise(0.0).alias(f"m{m}") for m in _EFFECT_MONTHS],
    )


def seasonal_trend_forecast(lines: DataFrame, horizon: int = HORIZON, min_months: int = MIN_MONTHS) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after the last order month.

    Needs at least ``min_months`` months of history, else returns no rows.
    """
    dated = lines.where(F.col("order_date").isNotNull())
    monthly = dated.groupBy(month_start().alias("sales_month")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("_rev")
    )
    bounds = monthly.agg(F.min("sales_month").alias("_first"), F.max("sales_month").alias("_last"))
    span = bounds.first()
    empty = lines.sparkSession.createDataFrame([], "forecast_month date, forecast_revenue double")
    if span is None or span["_first"] is None:
        return empty
    first, last = span["_first"], span["_last"]
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    if months < min_months:
        return empty

    series = (
        month_spine(bounds, "_first", "_last")
        .join(monthly, "sales_month", "left")
        .select("sales_month", F.coalesce("_rev", F.lit(0.0)).alias("label"), F.lit(first).alias("_first"))
    )
    assembler = VectorAssembler(inputCols=["t"] + [f"m{m}" for m in _EFFECT_MONTHS], outputCol="features")
    train = assembler.transform(_features(series, "_first", "sales_month"))
    model = LinearRegression(
        solver="normal", regParam=0.0, fitIntercept=True, standardization=False
    ).fit(train)

    ahead = bounds.select(
        F.explode(
            F.sequence(
                F.add_months("_last", 1), F.add_months("_last", horizon), F.expr("interval 1 month")
            )
        ).alias("forecast_month"),
        F.col("_first"),
    )
    scored = model.transform(assembler.transform(_features(ahead, "_first", "forecast_month")))
    return scored.select("forecast_month", F.col("prediction").alias("forecast_revenue")).orderBy(
        "forecast_month"
    )
