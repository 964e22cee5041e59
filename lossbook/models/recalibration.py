"""Platt scaling: recalibrate stored PDs to observed defaults by logistic regression on their log odds (Platt, 1999)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.evidence import outcome_sums
from lossbook.functions.scoring import log_odds
from lossbook.models.logistic import LogisticModel, fit_logistic
from lossbook.sources.scratch import materialize


def fit_recalibration(outcomes: DataFrame) -> LogisticModel:
    """Fit the maximum-likelihood intercept and slope on the log odds of the stored PDs.

    A unique finite solution exists only if some good loan has a higher PD than some bad loan, and vice versa.
    """
    outcome_counts = materialize(
        outcomes.groupBy(log_odds(F.col("pd_12m")).alias("log_odds")).agg(
            *outcome_sums()
        )
    )
    good_log_odds, bad_log_odds = (
        F.when(F.col(name) > 0, F.col("log_odds"))
        for name in ("good_count", "bad_count")
    )
    if not outcome_counts.agg(
        (F.min(bad_log_odds) < F.max(good_log_odds))
        & (F.min(good_log_odds) < F.max(bad_log_odds))
    ).first()[0]:
        raise ValueError(
            "PDs cannot be recalibrated: those of good and bad loans do not overlap"
        )
    return fit_logistic(outcome_counts, ["log_odds"], c=math.inf)


def apply_recalibration(predictions: DataFrame, model: LogisticModel) -> DataFrame:
    """Add a ``calibrated_pd`` column derived from ``pd_12m``."""
    return model.score(
        predictions.withColumn("log_odds", log_odds(F.col("pd_12m"))), "calibrated_pd"
    ).drop("log_odds")
