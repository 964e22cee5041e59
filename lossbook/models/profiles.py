"""Risk profiles: good and bad loan counts aggregated by feature vector.

Binned features have low cardinality, so even a very large portfolio has a modest number of distinct feature
vectors. Fitting on those vectors, weighted by their good and bad counts, is equivalent to fitting on the loans.
The loans are therefore scanned only once, regardless of the number of iterations or models.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lossbook.functions.evidence import outcome_sums
from lossbook.operators.evidence import (
    CutPoints,
    with_outcome_counts,
    bin_numeric_features,
    encode,
    woe_table,
)
from lossbook.policy import MODEL_FEATURES, FeatureSet
from lossbook.sources.scratch import materialize, materialize_summary

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"


class SingleClassError(ValueError):
    """Raised when the training loans are all good or all bad."""

    def __init__(self) -> None:
        super().__init__("Training needs both good and bad loans")


class EncodedProfiles(NamedTuple):
    """A weight-of-evidence (WoE) table and the risk profiles encoded with it."""

    bins: DataFrame
    profiles: DataFrame


def build_risk_profiles(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count good and bad loans grouped by ``columns`` and materialize the result."""
    return materialize(
        with_outcome_counts(loans)
        .groupBy(*(f"`{name}`" for name in columns))
        .agg(*outcome_sums())
    )


def build_encoded_profiles(
    loans: DataFrame,
    cut_points: CutPoints,
    features: FeatureSet = MODEL_FEATURES,
    by: Sequence[str] = (),
    train_filter: str = "true",
) -> EncodedProfiles:
    """Aggregate loans into binned, WoE-encoded profiles, using ``by`` as additional grouping columns.

    WoE values are computed from the profiles matching ``train_filter``, a SQL predicate on those columns.
    """
    binned = build_risk_profiles(
        bin_numeric_features(loans, cut_points), [*features.names, *by]
    )
    bins = materialize_summary(
        woe_table(binned.filter(train_filter), cut_points, features)
    )
    encoded = encode(binned, bins, features, spread_by=", ".join(features.names))
    return EncodedProfiles(bins, materialize(encoded.drop("unseen_count")))
