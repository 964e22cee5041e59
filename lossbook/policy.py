"""Credit policy configuration: staging thresholds, loss assumptions, score scaling and model features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class ProvisionPolicy:
    """IFRS 9 staging thresholds and LGD assumptions.

    Fractions are stored as ``Decimal`` because floats would make monetary arithmetic inexact.
    """

    haircut: Decimal = Decimal("0.20")
    lgd_floor: Decimal = Decimal("0.05")
    lgd_cap: Decimal = Decimal("0.90")
    arrears_days: int = 30
    default_days: int = 90
    high_pd: Decimal = Decimal("0.10")

    def __post_init__(self) -> None:
        for name in ("haircut", "lgd_floor", "lgd_cap", "high_pd"):
            fraction = Decimal(str(getattr(self, name)))
            if not 0 <= fraction <= 1:
                raise ValueError(f"{name} must lie between 0 and 1, not {fraction}")
            object.__setattr__(self, name, fraction)
        if self.lgd_floor > self.lgd_cap:
            raise ValueError("lgd_floor must not exceed lgd_cap")


@dataclass(frozen=True)
class ScoreScale:
    """Scorecard scaling from good-to-bad odds to points, set by an anchor and the points to double the odds (PDO)."""

    anchor_points: float = 600
    anchor_odds: float = 50
    points_per_doubling: float = 20
    lowest: int = 300
    highest: int = 850

    @property
    def points_per_log_odds(self) -> float:
        return self.points_per_doubling / math.log(2)


@dataclass(frozen=True)
class FeatureSet:
    """Model feature column names. Features not listed as categorical are numeric."""

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)

    @property
    def encoded(self) -> tuple[str, ...]:
        """Names of the weight of evidence (WoE) encoded feature columns."""
        return tuple(name + WOE_SUFFIX for name in self.names)


STANDARD_POLICY = ProvisionPolicy()
STANDARD_SCALE = ScoreScale()

WOE_SUFFIX = "_woe"
BORROWER_FEATURES = (
    "age",
    "employment_status",
    "annual_income",
    "debt_to_income_ratio",
    "credit_score_bureau",
)
LOAN_FEATURES = ("loan_amount", "interest_rate_pct")
MODEL_FEATURES = FeatureSet(
    BORROWER_FEATURES + LOAN_FEATURES, categorical=("employment_status",)
)

# Lifetime PD assumes this remaining term for every loan.
LIFETIME_YEARS = 3

# Random seed for the train/test split, gradient-boosted trees and bootstrap sampling.
SEED = 42
