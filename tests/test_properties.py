"""Properties that hold on any input: totals add up, shares sum to 100, and
results do not depend on how the rows are partitioned."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscope.plans import customers, kpis, markets, products, shipping, trends
from orderscope.sources import tables


@pytest.fixture(scope="module")
def lines(spark, odd):
    return tables.order_lines(spark, odd)


def _total(lines):
    return lines.agg(F.sum("sales")).first()[0]


def test_region_revenue_adds_up_to_the_total(lines):
    rows = markets.sales_by_region(lines).collect()
    total = _total(lines)
    assert abs(sum(r["total_revenue"] or 0 for r in rows) - total) <= Decimal("0.005") * len(rows)


def test_last_running_total_is_the_total(lines):
    rows = trends.running_revenue(lines).collect()
    assert rows[-1]["cumulative_revenue"] == round(_total(lines), 2)
    (kpi,) = kpis.executive_kpis(lines).collect()
    assert kpi["total_revenue"] == rows[-1]["cumulative_revenue"]


def test_shares_sum_to_one_hundred(lines):
    shares = [r["revenue_share_percent"] for r in products.category_share(lines).collect()]
    assert abs(sum(shares) - 100) <= Decimal("0.005") * len(shares)
    bands = [r["order_share_percent"] for r in shipping.shipping_speed_groups(lines).collect()]
    assert abs(sum(bands) - 100) <= Decimal("0.005") * len(bands)
    curve = customers.customer_decile_curve(lines).collect()
    assert curve[-1]["cumulative_share_percent"] == Decimal("100.00")


@pytest.mark.parametrize(
    "analysis",
    [
        products.top_products,
        products.low_performing_products,
        customers.top_customers,
        products.top_products_per_category,
        customers.revenue_concentration,
        customers.customer_decile_curve,
        products.product_pareto,
        markets.state_rank_in_region,
    ],
    ids=lambda f: f.__name__,
)
def test_results_survive_repartitioning(lines, analysis):
    original = analysis(lines).collect()
    shuffled = analysis(lines.repartition(13, "row_id")).collect()
    assert sorted(map(repr, original)) == sorted(map(repr, shuffled))
