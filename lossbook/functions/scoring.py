"""Convert a 12-month probability of default to lifetime PD, scorecard points and score band."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.functions.numeric import clamp
from lossbook.policy import LIFETIME_YEARS, STANDARD_SCALE, ScoreScale

# PDs are clamped to these bounds before computing odds, so that 0 and 1 give finite results.
PD_LIMITS = (0.0001, 0.9999)

# Score band labels, and the lower bounds of the second, third and fourth bands.
SCORE_BANDS = (
    "1. Poor (< 500)",
    "2. Fair (500-599)",
    "3. Good (600-699)",
    "4. Excellent (700+)",
)
BAND_LIMITS = (500, 600, 700)


def is_probability(pd: Column) -> Column:
    """Return true for values in [0, 1]. Spark orders NaN above every number, so NaN returns false."""
    return pd.between(0, 1)


def to_stored_pd(pd: Column) -> Column:
    """Cast a PD to its storage type: six decimal places, rounded half up."""
    return pd.cast("decimal(8,6)")


def lifetime_pd(pd_12m: Column, years: Column | float = LIFETIME_YEARS) -> Column:
    """Return the unrounded cumulative PD over ``years``, assuming a constant hazard rate."""
    return 1 - F.pow(1 - pd_12m, F.lit(years))


def stored_lifetime_pd(pd_12m: Column) -> Column:
    """Convert a decimal PD to lifetime PD at storage precision, avoiding floating-point error in the sixth place."""
    return to_stored_pd(1 - reduce(operator.mul, [1 - pd_12m] * LIFETIME_YEARS))


def to_decimal_pd(pd: Column) -> Column:
    """Cast a floating-point probability to decimal, using its shortest decimal representation."""
    return pd.cast("decimal(25,24)")


def log_odds(pd: Column) -> Column:
    """Return the natural logarithm of the odds of default."""
    clamped_pd = _clamp_pd(pd)
    return F.log(clamped_pd / (1 - clamped_pd))


def log_odds_to_probability(log_odds_of_default: Column) -> Column:
    """Apply the logistic function, the inverse of :func:`log_odds`."""
    return 1 / (1 + F.exp(-log_odds_of_default))


def scorecard_points(pd: Column, scale: ScoreScale = STANDARD_SCALE) -> Column:
    """Convert a PD to integer scorecard points, rounded down; higher is safer."""
    clamped_pd = _clamp_pd(pd)
    doublings = F.log2((1 - clamped_pd) / (scale.anchor_odds * clamped_pd))
    points = clamp(
        scale.anchor_points + scale.points_per_doubling * doublings,
        scale.lowest,
        scale.highest,
    )
    return F.when(pd.isNotNull(), F.floor(points).cast("int"))


def score_band_sql(points_col: str) -> str:
    """Build SQL that maps ``points_col`` to its score band, for use in view definitions."""
    when_clauses = [
        f"WHEN {points_col} < {limit} THEN '{band}'"
        for limit, band in zip(BAND_LIMITS, SCORE_BANDS)
    ]
    return f"CASE {' '.join(when_clauses)} WHEN {points_col} IS NOT NULL THEN '{SCORE_BANDS[-1]}' END"


def score_band(points_col: str = "scorecard_points") -> Column:
    """Return the score band for ``points_col``, or null if the score is null."""
    return F.expr(score_band_sql(points_col))


def _clamp_pd(pd: Column) -> Column:
    return clamp(pd.cast("double"), *PD_LIMITS)
