"""Credit scorecard: feature bins and their logistic model, saved and applied as a unit."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.scoring import lifetime_pd, scorecard_points
from lossbook.models.logistic import LogisticModel, fit_logistic
from lossbook.models.profiles import build_encoded_profiles
from lossbook.operators.evidence import CutPoints, encode
from lossbook.policy import (
    MODEL_FEATURES,
    STANDARD_SCALE,
    WOE_SUFFIX,
    FeatureSet,
    ScoreScale,
)
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.schemas import SCORECARD, Table
from lossbook.sources.warehouse import Warehouse

# Feature and bin name of the row that holds the intercept and the base points.
BASE = "base"


@dataclass(frozen=True)
class Scorecard:
    """A table of bins with their weight of evidence (WoE), and the model fitted on the WoE-encoded features."""

    bins: DataFrame
    model: LogisticModel
    features: FeatureSet = MODEL_FEATURES

    @classmethod
    def fit(
        cls,
        loans: DataFrame,
        cut_points: CutPoints,
        features: FeatureSet = MODEL_FEATURES,
    ) -> Scorecard:
        """Fit WoE values and coefficients on all the given loans."""
        bins, profiles = build_encoded_profiles(loans, cut_points, features)
        return cls(bins, fit_logistic(profiles, features.encoded), features)

    @classmethod
    def load(
        cls,
        warehouse: Warehouse,
        source: Table = SCORECARD,
        features: FeatureSet = MODEL_FEATURES,
    ) -> Scorecard:
        """Load the most recently saved scorecard, or a copy stored in ``source``."""
        warehouse.require(source)
        table = warehouse.read(source)
        coefficients = dict(
            table.select("feature_name", "coefficient").distinct().collect()
        )
        model = LogisticModel(
            coefficients[BASE],
            {name + WOE_SUFFIX: coefficients[name] for name in features.names},
        )
        return cls(
            table.filter(F.col("feature_name") != BASE).drop("coefficient", "points"),
            model,
            features,
        )

    def save(self, warehouse: Warehouse) -> None:
        """Write :meth:`table` to the warehouse. Using a single table keeps bins and coefficients in sync."""
        warehouse.replace(SCORECARD, self.table())

    def table(self, scale: ScoreScale = STANDARD_SCALE) -> DataFrame:
        """Return the base points and the points per bin. A loan's points sum to its score before clamping."""
        spark = self.bins.sparkSession
        factor = scale.points_per_log_odds
        intercept = self.model.intercept
        coefficient_rows = [
            (name, self.model.coefficients[name + WOE_SUFFIX])
            for name in self.features.names
        ]
        coefficients = create_local_dataframe(
            spark, coefficient_rows, "feature_name string, coefficient double"
        )
        bin_points = self.bins.join(
            F.broadcast(coefficients), "feature_name"
        ).withColumn("points", -factor * F.col("coefficient") * F.col("woe"))
        base_points = scale.anchor_points - factor * (
            math.log(scale.anchor_odds) + intercept
        )
        base_df = create_local_dataframe(
            spark,
            [(BASE, BASE, None, None, None, intercept, base_points)],
            SCORECARD.schema,
        )
        return base_df.unionByName(SCORECARD.conform(bin_points))

    def score(self, loans: DataFrame, spread_by: str = "loan_id") -> DataFrame:
        """Add ``unseen_count``, unrounded 12-month and lifetime PDs, and points to loans with raw features."""
        scored = self.model.score(encode(loans, self.bins, self.features, spread_by))
        pd = F.col("pd_12m")
        return scored.withColumns(
            {"pd_lifetime": lifetime_pd(pd), "scorecard_points": scorecard_points(pd)}
        )

    def reasons(
        self, loans: DataFrame, max_reasons: int = 3, scale: ScoreScale = STANDARD_SCALE
    ) -> DataFrame:
        """Return each loan's reason codes: features ranked by points lost relative to their best bin, largest first."""
        woe_ranges = (
            self.bins.groupBy("feature_name").agg(F.min("woe"), F.max("woe")).collect()
        )
        shortfalls = []
        for name, min_woe, max_woe in woe_ranges:
            points_per_woe = (
                -scale.points_per_log_odds * self.model.coefficients[name + WOE_SUFFIX]
            )
            shortfall = points_per_woe * (
                F.col(name + WOE_SUFFIX) - (max_woe if points_per_woe > 0 else min_woe)
            )
            shortfalls.append(
                F.struct(shortfall.alias("points"), F.lit(name).alias("feature_name"))
            )
        top_reasons = F.slice(F.sort_array(F.array(*shortfalls)), 1, max_reasons)
        return (
            encode(loans, self.bins, self.features)
            .select("loan_id", F.posexplode(top_reasons).alias("place", "reason"))
            .filter("reason.points < 0")
            .selectExpr(
                "loan_id",
                "place + 1 AS reason_rank",
                "reason.feature_name",
                "-reason.points AS points_lost",
            )
        )
