"""Confidence interval for the Gini coefficient using the Poisson bootstrap (Hanley and MacGibbon, 2006).

Each resample gives every loan a Poisson(1) weight. A sum of Poisson draws is also Poisson, so each distinct PD
needs only one draw for its good count and one for its bad count. The loans are scanned once, and the remaining
work depends only on the number of distinct PDs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.evidence import outcome_sums
from lossbook.functions.scoring import to_stored_pd
from lossbook.policy import SEED

# PDs are resampled in ranges of width 1 / _RANGES_PER_UNIT. At six decimals, each has at most 2,000 distinct PDs.
_RANGES_PER_UNIT = 500


def gini_interval(
    outcomes: DataFrame,
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the exact Gini of the stored PDs and its bootstrap standard error and confidence bounds."""
    per_range = (
        outcomes.groupBy(to_stored_pd(F.col("pd_12m")).alias("pd_12m"))
        .agg(*outcome_sums())
        .withColumn(
            "pd_range", F.floor(F.col("pd_12m") * _RANGES_PER_UNIT).cast("long")
        )
        .groupBy("pd_range")
        .applyInArrow(
            _make_resampler(num_resamples, seed),
            "draw long, pd_range long, goods long, bads long, pairs double",
        )
    )
    lower_ranges_window = (
        Window.partitionBy("draw")
        .orderBy("pd_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_draw = (
        per_range.withColumn(
            "goods_below",
            F.coalesce(F.sum("goods").over(lower_ranges_window), F.lit(0)),
        )
        .groupBy("draw")
        .agg(
            F.expr("sum(goods + bads) AS loans"),
            F.expr("sum(bads) AS bads"),
            F.expr(
                "2 * try_divide(sum(pairs + double(bads) * goods_below), double(sum(bads)) * sum(goods)) - 1"
            ).alias("gini"),
        )
    )
    tail_probability = (1 - confidence) / 2
    return per_draw.selectExpr(
        "coalesce(max(loans) FILTER (WHERE draw = 0), 0) AS loan_count",
        "coalesce(max(bads) FILTER (WHERE draw = 0), 0) AS bad_count",
        "max(gini) FILTER (WHERE draw = 0) AS gini",
        "stddev(gini) FILTER (WHERE draw > 0) AS std_error",
        f"percentile(gini, {tail_probability}D) FILTER (WHERE draw > 0) AS gini_low",
        f"percentile(gini, {1 - tail_probability}D) FILTER (WHERE draw > 0) AS gini_high",
    )


def _make_resampler(num_resamples: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that resamples one PD range and returns one row per draw. Draw 0 is the original sample."""

    def resample(pd_counts: pa.Table) -> pa.Table:
        pd_range = pd_counts["pd_range"][0].as_py()
        sorted_counts = pd_counts.sort_by("pd_12m")
        rng = np.random.default_rng([seed, pd_range % 2**32])
        goods, bads = (
            np.vstack([counts, rng.poisson(counts, (num_resamples, len(counts)))])
            for counts in (
                sorted_counts["good_count"].to_numpy(),
                sorted_counts["bad_count"].to_numpy(),
            )
        )
        concordant_pairs = (bads * (goods.cumsum(axis=1) - goods / 2)).sum(axis=1)
        return pa.table(
            {
                "draw": np.arange(num_resamples + 1),
                "pd_range": np.full(num_resamples + 1, pd_range),
                "goods": goods.sum(axis=1),
                "bads": bads.sum(axis=1),
                "pairs": concordant_pairs,
            }
        )

    return resample
