"""Approximate answers stay inside their stated bounds; the forecast matches least squares."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from orderscope.plans import forecast, sketches
from orderscope.sources import tables


def test_distinct_estimates_within_five_percent(spark, odd):
    lines = tables.order_lines(spark, odd)
    est = {r[0]: (r[1], r[2]) for r in sketches.approx_distinct_customers_by_month(lines).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in lines.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month"))
        .agg(F.count_distinct("customer_id"), F.count_distinct("order_id"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for month, (c, o) in exact.items():
        assert abs(est[month][0] - c) <= 0.05 * c and abs(est[month][1] - o) <= 0.05 * o


def test_quantiles_are_values_within_rank_tolerance(spark, odd):
    lines = tables.order_lines(spark, odd)
    out = sketches.approx_sales_quantiles_by_category(lines).collect()
    for row in out:
        values = sorted(
            r[0]
            for r in lines.where(F.col("category").eqNullSafe(F.lit(row["category"])) & F.col("sales").isNotNull())
            .select("sales")
            .collect()
        )
        n = len(values)
        assert row["lines"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - n / 100 <= q * n <= hi + n / 100


def test_heavy_products_found(spark, odd):
    lines = tables.order_lines(spark, odd)
    n = lines.count()
    got = {r[0]: r[1] for r in sketches.approx_top_products(lines).collect()}
    exact = {r[0]: r[1] for r in lines.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert pid not in got


def test_forecast_matches_least_squares(spark, small):
    lines = tables.order_lines(spark, small)
    monthly = {
        r[0]: float(r[1] or 0)
        for r in lines.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month"))
        .agg(F.sum("sales"))
        .collect()
    }
    first, last = min(monthly), max(monthly)
    months = []
    d = first
    while d <= last:
        months.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)

    def design(ms):
        x = np.zeros((len(ms), 13))
        for i, m in enumerate(ms):
            t = (m.year - first.year) * 12 + m.month - first.month
            x[i, 0], x[i, 1] = 1.0, t
            if m.month > 1:
                x[i, m.month] = 1.0
        return x

    y = np.array([monthly.get(m, 0.0) for m in months])
    beta, *_ = np.linalg.lstsq(design(months), y, rcond=None)
    ahead = []
    d = months[-1]
    for _ in range(12):
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        ahead.append(d)
    expected = design(ahead) @ beta
    got = forecast.seasonal_trend_forecast(lines).collect()
    assert [r[0] for r in got] == ahead
    for r, e in zip(got, expected):
        assert abs(r[1] - e) <= 1e-6 * max(1.0, abs(e))
