"""Macroeconomic default model: a logistic regression of monthly first defaults on the macro indicators."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.models.logistic import LogisticModel, RegressionSpec, fit_logistic_models
from lossbook.models.profiles import SingleClassError
from lossbook.operators.macro import INDICATORS, with_macro
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.scratch import materialize_summary

# The fit converges in about ten iterations if the likelihood has a maximum, and diverges otherwise.
_MAX_ITERATIONS = 30


class NoFiniteEstimateError(ValueError):
    """Raised when finite coefficients cannot be estimated from the default history."""


def with_lagged_macro(months: DataFrame, macro: DataFrame) -> DataFrame:
    """Add the latest indicators recorded before the start of each month, or nulls if there are none."""
    return materialize_summary(
        with_macro(
            months.withColumn("eve", F.date_sub("month_start", 1)), macro, "eve"
        ).drop("eve")
    )


def fit_default_rate(months: DataFrame) -> LogisticModel:
    """Fit an unregularised model on all loan-months with non-null indicators, using their monthly counts."""
    training_data = months.dropna(subset=list(INDICATORS)).selectExpr(
        *INDICATORS,
        "at_risk_count - default_count AS good_count",
        "default_count AS bad_count",
    )
    # Safe to collect: at most one row per calendar month.
    design_matrix = np.array(
        training_data.select(F.lit(1), *INDICATORS).collect(), float
    )
    if len(design_matrix) <= len(INDICATORS) or np.linalg.matrix_rank(
        design_matrix
    ) <= len(INDICATORS):
        raise NoFiniteEstimateError(
            "The indicators do not vary independently over the months at risk"
        )
    try:
        return fit_logistic_models(
            training_data.coalesce(1),
            [RegressionSpec(INDICATORS, c=math.inf)],
            _MAX_ITERATIONS,
        )[0]
    except (SingleClassError, ArithmeticError, np.linalg.LinAlgError) as exc:
        raise NoFiniteEstimateError(
            "No finite coefficients maximise the likelihood of these defaults"
        ) from exc


def build_planner_outlook(
    scenarios: DataFrame, macro: DataFrame, model: LogisticModel, run_date: date
) -> DataFrame:
    """Return the planner's scenarios with their modelled default intensity as a multiple of the baseline.

    The baseline is the latest macro record as of the run date. Scenarios without a positive weight are dropped,
    and the remaining weights are normalised to sum to 1.
    """
    intensity = F.log1p(F.exp(F.expr(model.log_odds_sql())))
    run_date_df = create_local_dataframe(macro.sparkSession, [(run_date,)], "day date")
    baseline_intensity = (
        with_macro(run_date_df, macro, "day").select(intensity).first()[0]
    )
    if baseline_intensity is None:
        raise ValueError(f"There is no macro record up to {run_date}")
    active_scenarios = scenarios.filter("weight > 0")
    normalised_weight = F.col("weight") / active_scenarios.agg(F.sum("weight")).scalar()
    return materialize_summary(
        active_scenarios.select(
            F.col("scenario_name").alias("scenario"),
            normalised_weight.cast("decimal(13,12)").alias("weight"),
            *INDICATORS,
            F.round(intensity / baseline_intensity, 4).alias("intensity_factor"),
        )
    )
