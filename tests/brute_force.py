"""Naive single-machine reference implementations of the fitted operators, using one row per loan."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd

from lossbook.policy import MODEL_FEATURES
from tests.support import run_sql


def table(folder: str, query: str) -> pd.DataFrame:
    return run_sql(folder, query).to_pandas()


def load_modelling_loans(folder: str) -> pd.DataFrame:
    query = "SELECT *, is_defaulted = 1 AS bad FROM fact_loans JOIN dim_borrowers USING (borrower_id) ORDER BY loan_id"
    return table(folder, query)


def compute_woe_iv(bins, is_bad) -> pd.DataFrame:
    """Compute the good and bad counts, WoE and IV for each distinct value in ``bins``."""
    labels, indices = np.unique(np.asarray(bins), return_inverse=True)
    goods, bads = (
        np.bincount(indices[mask], minlength=len(labels))
        for mask in (~np.asarray(is_bad), np.asarray(is_bad))
    )
    g, b = (counts.clip(0.99) / counts.clip(0.99).sum() for counts in (goods, bads))
    return pd.DataFrame(
        {
            "good": goods,
            "bad": bads,
            "woe": np.log(g / b),
            "iv": (g - b) * np.log(g / b),
        },
        labels,
    )


def assign_bins(values, cuts) -> np.ndarray:
    return np.searchsorted(
        np.array(sorted(cuts), float), np.asarray(values, float), side="right"
    )


def quantile_cuts(values) -> list:
    sorted_values = sorted(values)
    return sorted(
        {
            sorted_values[math.ceil(Fraction(k * len(sorted_values), 50)) - 1]
            for k in range(1, 50)
        }
    )


def greedy_cuts(values, is_bad, candidates) -> list:
    values = np.asarray(values, float)
    cuts = []
    best_iv = 0.0
    while len(cuts) < 7:
        valid_splits = []
        for candidate in set(candidates) - set(cuts):
            bins = assign_bins(values, [*cuts, candidate])
            if 20 * np.bincount(bins, minlength=len(cuts) + 2).min() >= len(values):
                valid_splits.append(
                    (-round(compute_woe_iv(bins, is_bad).iv.sum(), 12), candidate)
                )
        if (
            not valid_splits
            or not -min(valid_splits)[0] > best_iv
            or -min(valid_splits)[0] < 1.1 * best_iv
        ):
            break
        best_iv = -min(valid_splits)[0]
        cuts = sorted([*cuts, min(valid_splits)[1]])
    return cuts


def isotonic_rates(goods: list[int], bads: list[int]) -> list[Fraction]:
    """Fit a non-decreasing isotonic regression using the max-min formula over pooled bad rates."""
    num_bins = len(goods)
    pooled_rates = {
        (start, end): Fraction(
            sum(bads[start:end]), sum(bads[start:end]) + sum(goods[start:end])
        )
        for start in range(num_bins)
        for end in range(start + 1, num_bins + 1)
    }
    return [
        max(
            min(pooled_rates[start, end] for end in range(i + 1, num_bins + 1))
            for start in range(i + 1)
        )
        for i in range(num_bins)
    ]


def encode(folder: str, train_df: pd.DataFrame, loans: pd.DataFrame) -> np.ndarray:
    """WoE-encode each loan's features using the analyst-defined bins. Bins with no training loans yield NaN."""
    cuts = table(folder, "FROM feature_cuts")
    columns = []
    for name in MODEL_FEATURES.names:
        train_values = train_df[name]
        loan_values = loans[name]
        if name in MODEL_FEATURES.numeric:
            cut_points = set(cuts.cut_value[cuts.feature_name == name])
            train_values = assign_bins(train_values, cut_points)
            loan_values = assign_bins(loan_values, cut_points)
        columns.append(
            compute_woe_iv(train_values, train_df.bad).woe.reindex(loan_values)
        )
    return np.column_stack(columns)


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (
        1 + np.exp(-weights[0] - (np.nan_to_num(features) * weights[1:]).sum(axis=1))
    )


def log_losses(pds: np.ndarray, is_bad) -> np.ndarray:
    return -np.log(np.where(is_bad, pds, 1 - pds))


def fit(features: np.ndarray, is_bad, c: float = 1.0) -> np.ndarray:
    """Fit a logistic regression's intercept and coefficients by IRLS, adding the L2 penalty as extra rows."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.eye(design.shape[1])[1:] / math.sqrt(c)
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        pds = predict(weights, features)
        std = np.sqrt(pds * (1 - pds))
        target = std * (design @ weights) + (np.asarray(is_bad) - pds) / std
        weights = np.linalg.lstsq(
            np.vstack([design * std[:, None], ridge]), np.pad(target, (0, len(ridge)))
        )[0]
    return weights


def delong_placements(pds, is_bad) -> tuple[np.ndarray, np.ndarray]:
    """Return DeLong placement values: each bad loan's AUC against all goods, and each good loan's against all bads."""
    pds = np.asarray(pds, float)
    is_bad = np.asarray(is_bad, bool)
    bads = np.sort(pds[is_bad])
    goods = np.sort(pds[~is_bad])

    def get_percentile_ranks(reference: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return (
            (
                reference.searchsorted(scores, "left")
                + reference.searchsorted(scores, "right")
            )
            / 2
            / len(reference)
        )

    return get_percentile_ranks(goods, bads), 1 - get_percentile_ranks(bads, goods)


def auc(pds, is_bad) -> float:
    return delong_placements(pds, is_bad)[0].mean()


def ks(pds, is_bad) -> float:
    pds, is_bad = np.asarray(pds, float), np.asarray(is_bad, bool)
    bad_cdf, good_cdf = (
        np.sort(pds[mask]).searchsorted(pds, "right") / mask.sum()
        for mask in (is_bad, ~is_bad)
    )
    return np.abs(bad_cdf - good_cdf).max()


def pd_to_points(pd_12m: float) -> int:
    clipped_pd = min(max(pd_12m, 0.0001), 0.9999)
    return int(
        min(max(600 + 20 * math.log2((1 - clipped_pd) / (50 * clipped_pd)), 300), 850)
    )
