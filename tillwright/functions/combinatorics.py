"""Exact combination counts as Spark SQL expressions.

Counts are computed in decimal(38,0) and reported as bigint, or null when the
count exceeds the largest 64-bit signed integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
# C(n, r) is above the 64-bit range for 34 <= r <= n - 34.  So is a product after this many steps, and a sum
# that goes on for this many terms beyond its first: longer sequences cannot change a result.
TERMS = 68


def subsets_expr(n: str) -> Column:
    """2^n - 1 non-empty subsets of n items; null when above the 64-bit range."""
    return F.expr(f"CASE WHEN {n} < 63 THEN shiftleft(1L, CAST({n} AS INT)) - 1L "
                  f"WHEN {n} = 63 THEN {LONG_MAX}L END")


def _binomial_sql(n: str, r: str) -> str:
    """C(n, r) as decimal(38,0), saturating just above the 64-bit range."""
    k = f"least({r}, {n} - {r})"
    over = f"CAST({LONG_MAX} AS DECIMAL(38,0)) + 1"
    step = (f"IF(p > {LONG_MAX}, p, IF(p * ({n} - {k} + i) > CAST({LONG_MAX} AS DECIMAL(38,0)) * i, "
            f"{over}, CAST(p * ({n} - {k} + i) / i AS DECIMAL(38,0))))")
    return (f"IF({k} <= 0, CAST(1 AS DECIMAL(38,0)), "
            f"aggregate(sequence(1, CAST(least({k}, {TERMS}) AS INT)), CAST(1 AS DECIMAL(38,0)), (p, i) -> {step}))")


def binomial_sum_expr(n: str, lo: str, hi: str) -> Column:
    """Sum of C(n, r) for r from lo to hi inclusive; null when it exceeds the 64-bit range."""
    term = _binomial_sql(n, "r")
    acc0 = "named_struct('s', CAST(0 AS DECIMAL(38,0)), 'o', false)"
    step = (f"IF(acc.o, acc, named_struct('s', acc.s + {term}, "
            f"'o', acc.s + {term} > {LONG_MAX}))")
    finish = "IF(acc.o, CAST(NULL AS BIGINT), CAST(acc.s AS BIGINT))"
    return F.expr(f"IF({hi} < {lo}, 0L, aggregate(sequence(CAST({lo} AS INT), CAST(least({hi}, {lo} + {TERMS}) AS INT)), "
                  f"{acc0}, (acc, r) -> {step}, acc -> {finish}))")
