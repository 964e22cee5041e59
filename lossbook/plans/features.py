"""Queries for feature evaluation, binning and weight of evidence (WoE) encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.jobs import features as jobs
from lossbook.models.profiles import build_encoded_profiles
from lossbook.operators import binning, evidence, feature_review, portfolio, sketches
from lossbook.operators.views import FEATURE_RANKING
from lossbook.plans import book
from lossbook.policy import MODEL_FEATURES, FeatureSet
from lossbook.sources.inputs import read_tables
from lossbook.sources.schemas import (
    BORROWERS,
    FEATURE_INFORMATION_VALUES,
    LOANS,
    WOE_DATASET,
)
from lossbook.sources.scratch import materialize_if_large, materialize_summary
from lossbook.sources.warehouse import Warehouse

_NUMERIC_FEATURES = FeatureSet(MODEL_FEATURES.numeric)
_CATEGORICAL_FEATURES = FeatureSet(
    MODEL_FEATURES.categorical, MODEL_FEATURES.categorical
)


def modelling_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven model features and the label for each loan that has a borrower."""
    return portfolio.build_modelling_frame(
        *read_tables(spark, folder, LOANS, BORROWERS)
    )


def information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the information value (IV) and predictive power of each unbinned feature."""
    return evidence.information_values(
        _load_value_counts(spark, folder, MODEL_FEATURES)
    )


def iv_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed information values and return the features in descending IV order."""
    warehouse = Warehouse.trial_copy(
        spark, folder, LOANS, BORROWERS, FEATURE_INFORMATION_VALUES
    )
    jobs.refresh_information_values(warehouse)
    return FEATURE_RANKING.over(warehouse.read(FEATURE_INFORMATION_VALUES))


def woe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the good count, bad count and WoE for each analyst-defined bin."""
    return evidence.woe_table(
        evidence.with_outcome_counts(modelling_frame(spark, folder)),
        book.cuts(spark, folder),
    )


def woe_encode(spark: SparkSession, folder: str) -> DataFrame:
    """WoE-encode each loan's features using the analyst-defined bins."""
    cuts = book.cuts(spark, folder)
    binned_loans = materialize_if_large(
        evidence.bin_numeric_features(modelling_frame(spark, folder), cuts)
    )
    woe_bins = materialize_summary(
        evidence.woe_table(evidence.with_outcome_counts(binned_loans), cuts)
    )
    return WOE_DATASET.conform(evidence.encode(binned_loans, woe_bins))


def bin_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Fit supervised bins for the numeric features."""
    return binning.numeric_bins(_load_value_counts(spark, folder, _NUMERIC_FEATURES))


def bin_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit bins with a monotonic default rate for each numeric feature."""
    return binning.monotone_bins(_load_value_counts(spark, folder, _NUMERIC_FEATURES))


def bin_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Group employment statuses with similar default rates into a few bins."""
    return binning.category_bins(
        _load_value_counts(spark, folder, _CATEGORICAL_FEATURES), "employment_status"
    )


def build_woe_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job and return the model job's CSV input: all loans, WoE-encoded with supervised bins."""
    warehouse = Warehouse.trial_copy(
        spark, folder, LOANS, BORROWERS, FEATURE_INFORMATION_VALUES
    )
    jobs.build_woe_dataset(warehouse)
    return warehouse.read(WOE_DATASET)


def select_by_iv(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by binned IV and flag those selected for the reduced modelling dataset."""
    return jobs.select_features(
        Warehouse.trial_copy(spark, folder, LOANS, BORROWERS), book.cuts(spark, folder)
    )


def feature_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the first origination year."""
    return feature_review.population_stability_index(
        book.load_loans_with_borrowers(spark, folder), book.cuts(spark, folder)
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the WoE-encoded features to identify redundant ones."""
    encoded = build_encoded_profiles(
        modelling_frame(spark, folder), book.cuts(spark, folder)
    )
    return feature_review.correlations(encoded.profiles)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the numeric features as candidate cut points."""
    return sketches.estimate_feature_quantiles(modelling_frame(spark, folder))


def _load_value_counts(
    spark: SparkSession, folder: str, features: FeatureSet
) -> DataFrame:
    return evidence.portfolio_value_counts(
        *read_tables(spark, folder, LOANS, BORROWERS), features
    )
