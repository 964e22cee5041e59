"""Outcome counts, weight of evidence and information value.

Operators that evaluate a feature or a score take rows with ``good_count`` and ``bad_count``. A row may
represent a single loan or a pre-aggregated group of loans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces zero counts to avoid log(0).
ZERO_COUNT_REPLACEMENT = 0.99


def is_bad() -> Column:
    """Return true if the default flag is 1. Any other value, including null, counts as good."""
    return F.col("is_defaulted").eqNullSafe(1)


def loan_outcome_columns() -> dict[str, Column]:
    """Return per-loan ``good_count`` and ``bad_count`` expressions for ``withColumns``."""
    bad_count = is_bad().cast("long")
    return {"good_count": 1 - bad_count, "bad_count": bad_count}


def outcome_sums() -> list[Column]:
    """Return sum aggregates for ``good_count`` and ``bad_count``, aliased to the same names."""
    return [F.sum(name).alias(name) for name in ("good_count", "bad_count")]


def loan_count() -> Column:
    """Return the number of loans that a row represents."""
    return F.col("good_count") + F.col("bad_count")


def smooth_count(count: Column) -> Column:
    """Cast a count to double, replacing zero with ``ZERO_COUNT_REPLACEMENT``."""
    return F.greatest(count.cast("double"), F.lit(ZERO_COUNT_REPLACEMENT))


def weight_of_evidence(
    goods: Column, bads: Column, total_goods: Column, total_bads: Column
) -> Column:
    """Return ln(share of goods / share of bads); higher is safer. A single division keeps equal odds exactly equal."""
    return F.log((goods * total_bads) / (bads * total_goods))


def divergence(count_a: Column, count_b: Column) -> Column:
    """Return the aggregate sum of (a - b) * ln(a / b), where a and b are a row's shares of the two column totals.

    Between goods and bads this is the information value; between two periods, the population stability
    index. It equals the difference between two weighted means of ln(count_a / count_b), which needs no
    precomputed totals and so takes a single aggregation.
    """
    count_a = smooth_count(count_a)
    count_b = smooth_count(count_b)
    log_ratio = F.log(count_a / count_b)
    mean_diff = F.sum(count_a * log_ratio) / F.sum(count_a) - F.sum(
        count_b * log_ratio
    ) / F.sum(count_b)
    return F.greatest(mean_diff, F.lit(0.0))


def iv_strength(information_value: Column) -> Column:
    """Return the conventional predictive strength label for an information value."""
    return (
        F.when(information_value < 0.02, "Not Predictive")
        .when(information_value < 0.10, "Weak")
        .when(information_value < 0.30, "Medium")
        .when(information_value <= 0.50, "Strong")
        .when(information_value > 0.50, "Suspiciously High")
    )
