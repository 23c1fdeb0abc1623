"""Snippets for the DuckDB statements that state, in plain SQL, what each
analysis returns. The test suite runs them over the same Parquet tables and
compares their rows with the Spark results.

DuckDB divides decimals in floating point, so ratios use the same exact
integer rule as the Spark side: both operands in 1/1,000,000 units, the rounded
quotient in hundredths is (2|N| + |D|) // (2|D|) with the sign restored.
"""

from __future__ import annotations


def sql_money(expr: str) -> str:
    """Round to cents half away from zero, as DECIMAL(38,2)."""
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


def sql_ratio(num: str, den: str, multiplier: int = 1) -> str:
    """num * multiplier / den rounded to 2 places, exactly; NULL if den is 0 or NULL."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {multiplier * 100} + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.01 END)"
    )


def sql_growth(cur: str, prev: str) -> str:
    return sql_ratio(f"({cur}) - ({prev})", prev, 100)


def sql_columns(names: list[str], changed: dict[str, str]) -> str:
    """A select list of ``names``, where those in ``changed`` are worked out anew."""
    return ", ".join(f"{changed[c]} AS {c}" if c in changed else c for c in names)
