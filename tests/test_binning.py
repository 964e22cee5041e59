"""Tests for supervised binning against brute-force reference implementations."""

from __future__ import annotations

import math
import shutil
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest

from lossbook.operators import evidence
from lossbook.plans import features, features_sql
from lossbook.policy import MODEL_FEATURES, FeatureSet
from lossbook.sources.inputs import create_local_dataframe, read_table
from lossbook.sources.schemas import BORROWERS, FEATURE_CUTS, LOANS
from tests import brute_force
from tests.support import assert_frames_equal, collect_records, run_sql, write_parquet


def assert_bins_match_expected(bins: pd.DataFrame, values, is_bad, cuts: list) -> None:
    bins = bins.sort_values("bin_index")
    expected = brute_force.compute_woe_iv(brute_force.assign_bins(values, cuts), is_bad)
    assert list(bins.bin_index) == list(range(len(cuts) + 1))
    assert (list(bins.lower_bound), list(bins.upper_bound)) == (
        [None, *cuts],
        [*cuts, None],
    )
    assert (list(bins.good_count), list(bins.bad_count)) == (
        list(expected.good),
        list(expected.bad),
    )
    assert list(bins.woe) == pytest.approx(list(expected.woe))


def get_employment_status_bins(loans: pd.DataFrame):
    """Return the employment status bin index for each loan."""
    status = loans.employment_status
    category_counts = status.value_counts()
    rare_categories = sorted(
        category_counts.index, key=lambda name: (-category_counts[name], name)
    )[50:]
    pooled_status = status.where(
        ~status.isin(rare_categories), min(rare_categories, default="")
    )
    outcome_counts = loans.bad.groupby(pooled_status).agg(["sum", "size"])
    sorted_categories = sorted(
        outcome_counts.index,
        key=lambda name: (Fraction(*map(int, outcome_counts.loc[name])), name),
    )
    ranks = pooled_status.map(sorted_categories.index)
    return brute_force.assign_bins(
        ranks,
        brute_force.greedy_cuts(ranks, loans.bad, range(1, len(sorted_categories))),
    )


def test_numeric_bins(spark, folder):
    loans = brute_force.load_modelling_loans(folder)
    bins = features.bin_numeric(spark, folder).toPandas()
    assert set(bins.feature_name) == set(MODEL_FEATURES.numeric)
    for name, feature_bins in bins.groupby("feature_name"):
        cuts = brute_force.greedy_cuts(
            loans[name], loans.bad, brute_force.quantile_cuts(loans[name])
        )
        assert_bins_match_expected(feature_bins, loans[name], loans.bad, cuts)


def test_monotonic_bins(spark, folder):
    loans = brute_force.load_modelling_loans(folder)
    bins = features.bin_monotonic(spark, folder).toPandas()
    assert set(bins.feature_name) == set(MODEL_FEATURES.numeric)
    for name, feature_bins in bins.groupby("feature_name"):
        values = loans[name]
        candidates = [
            cut for cut in brute_force.quantile_cuts(values) if cut > values.min()
        ]
        counts = brute_force.compute_woe_iv(
            brute_force.assign_bins(values, candidates), loans.bad
        )
        goods = counts.good.tolist()
        bads = counts.bad.tolist()
        cuts, iv_by_direction = {}, {}
        for direction, class_counts in {
            "rising": (goods, bads),
            "falling": (bads, goods),
        }.items():
            rates = brute_force.isotonic_rates(*class_counts)
            cuts[direction] = [
                cut
                for index, cut in enumerate(candidates)
                if rates[index] != rates[index + 1]
            ]
            bin_indices = brute_force.assign_bins(values, cuts[direction])
            iv_by_direction[direction] = brute_force.compute_woe_iv(
                bin_indices, loans.bad
            ).iv.sum()
        best_direction = max(iv_by_direction, key=iv_by_direction.get)
        assert set(feature_bins.direction) == {best_direction}
        assert_bins_match_expected(
            feature_bins, values, loans.bad, cuts[best_direction]
        )


def test_categorical_bins(spark, folder):
    loans = brute_force.load_modelling_loans(folder)
    bins = (
        features.bin_categorical(spark, folder)
        .toPandas()
        .set_index("employment_status")
        .sort_index()
    )
    counts = brute_force.compute_woe_iv(loans.employment_status, loans.bad)
    expected = get_employment_status_bins(loans)
    assert list(bins.index) == list(counts.index)
    assert (list(bins.good_count), list(bins.bad_count)) == (
        list(counts.good),
        list(counts.bad),
    )
    loan_bins = bins.loc[loans.employment_status]
    assert list(loan_bins.bin_index) == list(expected)
    assert list(loan_bins.woe) == pytest.approx(
        list(brute_force.compute_woe_iv(expected, loans.bad).woe[expected])
    )


def test_woe_dataset_matches_supervised_bins(spark, folder):
    loans = brute_force.load_modelling_loans(folder)
    dataset = (
        features.build_woe_dataset(spark, folder).toPandas().sort_values("loan_id")
    )
    for name in ("loan_id", "borrower_code", "is_defaulted"):
        assert list(dataset[name]) == list(loans[name])
    bins = {"employment_status": get_employment_status_bins(loans)}
    for name in MODEL_FEATURES.numeric:
        cuts = brute_force.greedy_cuts(
            loans[name], loans.bad, brute_force.quantile_cuts(loans[name])
        )
        bins[name] = brute_force.assign_bins(loans[name], cuts)
    for name, bin_indices in bins.items():
        expected = brute_force.compute_woe_iv(bin_indices, loans.bad).woe[bin_indices]
        assert dataset[f"{name}_woe"].to_numpy() == pytest.approx(expected.to_numpy())


def test_value_counts_are_per_loan_and_exclude_unmatched_rows(spark, large_data_plans):
    feature_set = FeatureSet(("region", "amount"), categorical=("region",))
    borrowers_df = create_local_dataframe(
        spark,
        [(1, "north"), (2, None), (3, "no loans")],
        "borrower_id bigint, region string",
    )
    loans_df = create_local_dataframe(
        spark,
        [
            (1, 1, 10, 0),
            (2, 1, 10, 1),
            (3, 1, 20, 0),
            (4, 2, 20, 1),
            (5, None, 30, 1),
            (6, 9, 10, 1),
        ],
        "loan_id bigint, borrower_id bigint, amount int, is_defaulted int",
    )
    counts_df = evidence.portfolio_value_counts(
        loans_df, borrowers_df, feature_set
    ).orderBy("feature_name", "value", "category")
    assert list(map(tuple, counts_df.collect())) == [
        ("amount", 10, None, 1, 1),
        ("amount", 20, None, 1, 1),
        ("region", None, None, 0, 1),
        ("region", None, "north", 2, 1),
    ]


def copy_with_cut_points(source_dir: str, target_dir, cuts: list[dict]) -> str:
    for table in (LOANS, BORROWERS):
        shutil.copy(f"{source_dir}/{table.name}.parquet", target_dir)
    write_parquet(
        target_dir / "feature_cuts.parquet",
        FEATURE_CUTS,
        [dict(cut, cut_id=n) for n, cut in enumerate(cuts)],
    )
    return str(target_dir)


def test_duplicate_cut_points_do_not_change_bins(spark, small, tmp_path):
    cuts = collect_records(read_table(spark, small, FEATURE_CUTS))
    duplicate_cuts_dir = copy_with_cut_points(
        small, tmp_path, cuts * (12_000 // len(cuts))
    )
    assert_frames_equal(
        features.woe_table(spark, duplicate_cuts_dir), features.woe_table(spark, small)
    )


def test_supports_many_distinct_cut_points(spark, awkward, tmp_path):
    cuts = [
        dict(feature_name="loan_amount", cut_value=Decimal(1000 + 5 * step))
        for step in range(12_000)
    ]
    cuts += [
        dict(feature_name="age", cut_value=Decimal(step) / 2) for step in range(128)
    ]
    folder = copy_with_cut_points(awkward, tmp_path, cuts)
    assert_frames_equal(
        features.woe_table(spark, folder), run_sql(folder, features_sql.WOE_TABLE_SQL)
    )
    assert_frames_equal(
        features.woe_encode(spark, folder),
        run_sql(folder, features_sql.ENCODED_LOANS_SQL),
    )
