"""Column expressions shared by every analysis."""

from orderscope.functions.measures import (
    MONEY,
    growth_percent,
    mean_of,
    money,
    month_name,
    month_start,
    percent_of,
    round_ratio,
    shipping_days,
)

__all__ = [
    "MONEY",
    "growth_percent",
    "mean_of",
    "money",
    "month_name",
    "month_start",
    "percent_of",
    "round_ratio",
    "shipping_days",
]
