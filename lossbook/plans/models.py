"""Queries that train and apply probability of default (PD) models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lossbook.jobs.features import build_woe_dataset
from lossbook.jobs.predictions import fit_scorecard, train_and_score
from lossbook.models import evaluation, recalibration
from lossbook.models.boosted import BoostedModel, fit_boosted
from lossbook.models.logistic import LogisticModel, fit_logistic
from lossbook.models.profiles import TRAIN_FILTER, build_encoded_profiles
from lossbook.models.scorecard import Scorecard
from lossbook.models.split import with_split
from lossbook.operators import loading
from lossbook.operators.evidence import CutPoints, bin_numeric_features, encode
from lossbook.plans import book
from lossbook.policy import MODEL_FEATURES
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOANS,
    PREDICTIONS,
)
from lossbook.sources.scratch import materialize, materialize_if_large
from lossbook.sources.warehouse import Warehouse

_LOAN_PD_COLUMNS = ("loan_id", "is_defaulted", "split", "pd_12m")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the modelling loans 80/20 into training and test sets, stratified by default status."""
    return with_split(
        materialize(
            book.load_loans_with_borrowers(spark, folder).select(
                "loan_id", "is_defaulted"
            )
        )
    )


def logistic_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic model on the training set and predict the PD of every loan."""
    data = _TrainTestData.of(spark, folder)
    return data.logistic().score(data.encoded_loans()).select(*_LOAN_PD_COLUMNS)


def boosted_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the boosted trees on the training set and predict the PD of every loan."""
    data = _TrainTestData.of(spark, folder)
    return (
        data.boosted()
        .score_loans(data.encoded_loans(), data.profiles)
        .select(*_LOAN_PD_COLUMNS)
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the logistic model and the boosted trees by AUC, Gini and KS on the same test set."""
    data = _TrainTestData.of(spark, folder)
    return evaluation.compare_models(
        data.profiles, {"logistic": data.logistic(), "boosted": data.boosted()}
    )


def boosted_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's importance in the boosted trees alongside its information value."""
    data = _TrainTestData.of(spark, folder)
    return evaluation.importance_beside_iv(data.boosted(), data.bins)


def scorecard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scorecard on all loans and return its base points and points per bin."""
    scorecard = Scorecard.fit(
        book.load_loans_with_borrowers(spark, folder), book.cuts(spark, folder)
    )
    return scorecard.table().drop("lower_bound", "upper_bound")


def reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's reason codes: the three features that reduce its score the most."""
    cuts = book.cuts(spark, folder)
    loans = materialize_if_large(_load_binned_loans(spark, folder, cuts))
    return Scorecard.fit(loans, cuts).reasons(loans)


def score_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Score the loans that a load would insert, using a saved scorecard fitted on the existing portfolio."""
    warehouse = Warehouse.trial_copy(spark, folder, *book.MODELLING_TABLES)
    fit_scorecard(warehouse)
    loan_feed, borrower_feed, borrowers, loans = read_tables(
        spark, folder, LOAN_FEED, BORROWER_FEED, BORROWERS, LOANS
    )
    validated_loans = loading.validate_loans(
        loan_feed, loading.get_borrowers_after_load(borrower_feed, borrowers)
    )
    new_loans = loading.get_new_loans(validated_loans, loans).filter(
        "borrower_code IS NOT NULL"
    )
    return (
        Scorecard.load(warehouse)
        .score(new_loans, spread_by="loan_code")
        .select(
            "loan_code",
            "borrower_code",
            "unseen_count",
            "pd_12m",
            "pd_lifetime",
            "scorecard_points",
        )
    )


def train_and_score_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature and model jobs and return the predictions table."""
    warehouse = Warehouse.trial_copy(spark, folder, *book.SCORED_LOAN_TABLES)
    build_woe_dataset(warehouse)
    train_and_score(warehouse, book.RUN_DATE)
    return warehouse.read(PREDICTIONS).drop("created_at")


def out_of_time_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a model trained on earlier years against loans originated in the reporting year."""
    cutoff_date = book.RUN_DATE.replace(month=1, day=1)
    return evaluation.out_of_time(
        book.load_loans_with_borrowers(spark, folder),
        book.cuts(spark, folder),
        cutoff_date,
    )


def tune_regularisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the logistic model's cross-validated log loss and AUC for several regularisation penalties."""
    return evaluation.cross_validate(
        book.load_loans_with_borrowers(spark, folder), book.cuts(spark, folder)
    )


def stepwise_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the logistic model's features by forward stepwise selection."""
    encoded = build_encoded_profiles(
        book.load_loans_with_borrowers(spark, folder), book.cuts(spark, folder)
    )
    return evaluation.forward_selection(encoded.profiles)


def recalibrate_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored PD before and after recalibration to the observed defaults."""
    model = recalibration.fit_recalibration(book.load_scored_outcomes(spark, folder))
    return recalibration.apply_recalibration(
        read_table(spark, folder, PREDICTIONS).select("borrower_code", "pd_12m"), model
    )


def _load_binned_loans(spark: SparkSession, folder: str, cuts: CutPoints) -> DataFrame:
    """Load the modelling loans with one representative value per bin, which keeps them compact for later passes."""
    loans = book.load_loans_with_borrowers(spark, folder).select(
        "loan_id", "is_defaulted", *MODEL_FEATURES.names
    )
    return bin_numeric_features(loans, cuts)


class _TrainTestData(NamedTuple):
    """Loans labelled train or test, analyst-defined bins with counts over all loans, and encoded profiles per split."""

    loans: DataFrame
    bins: DataFrame
    profiles: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> _TrainTestData:
        cuts = book.cuts(spark, folder)
        loans = with_split(materialize(_load_binned_loans(spark, folder, cuts)))
        return cls(loans, *build_encoded_profiles(loans, cuts, by=["split"]))

    def logistic(self) -> LogisticModel:
        return fit_logistic(self.profiles.filter(TRAIN_FILTER), MODEL_FEATURES.encoded)

    def boosted(self) -> BoostedModel:
        return fit_boosted(self.profiles.filter(TRAIN_FILTER), MODEL_FEATURES.encoded)

    def encoded_loans(self) -> DataFrame:
        return encode(self.loans, self.bins)
