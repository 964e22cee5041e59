"""Model-independent feature checks: drift over time and pairwise correlation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.evidence import divergence, loan_count
from lossbook.functions.numeric import clamp
from lossbook.operators.evidence import (
    CutPoints,
    with_outcome_counts,
    bin_numeric_features,
    value_counts,
)
from lossbook.policy import MODEL_FEATURES, WOE_SUFFIX, FeatureSet
from lossbook.sources.scratch import materialize_summary


def population_stability_index(
    loans: DataFrame, cut_points: CutPoints, features: FeatureSet = MODEL_FEATURES
) -> DataFrame:
    """Compute the PSI of each binned feature per origination year, using the earliest year as the baseline."""
    binned_loans = with_outcome_counts(
        bin_numeric_features(loans, cut_points)
    ).withColumn("year", F.year("origination_date"))
    counts = materialize_summary(value_counts(binned_loans, features, by=["year"]))
    years = sorted(counts.agg(F.collect_set("year")).first()[0])
    base_year = min(years, default=0)
    later_years = F.lit(years[1:]).cast("array<int>")

    def count_for_year(year: Column | int) -> Column:
        return F.coalesce(F.try_element_at("by_year", F.lit(year)), F.lit(0))

    year_count = count_for_year(F.col("origination_year"))
    base_count = count_for_year(base_year)
    return (
        counts.groupBy("feature_name", "value", "category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", loan_count()))).alias(
                "by_year"
            )
        )
        .withColumn("origination_year", F.explode(later_years))
        .filter(year_count + base_count > 0)
        .groupBy("feature_name", "origination_year")
        .agg(
            F.sum(year_count).alias("loan_count"),
            F.sum(base_count).alias("base_count"),
            divergence(year_count, base_count).alias("psi"),
        )
    )


def correlations(
    encoded_outcomes: DataFrame, features: FeatureSet = MODEL_FEATURES
) -> DataFrame:
    """Compute the loan-weighted Pearson correlation of each pair of encoded features; null if either is constant."""
    pairs_sql = ", ".join(
        f"struct('{a}' AS feature_a, '{b}' AS feature_b, `{a}{WOE_SUFFIX}` AS x, `{b}{WOE_SUFFIX}` AS y)"
        for a, b in combinations(sorted(features.names), 2)
    )
    x = F.col("x")
    y = F.col("y")
    weight = F.col("loans")

    def co_moment(first: Column, second: Column) -> Column:
        return F.sum(weight * first * second) - F.sum(weight * first) * F.sum(
            weight * second
        ) / F.sum(weight)

    denominator = F.sqrt(co_moment(x, x) * co_moment(y, y))
    has_variance = F.expr("min(x) < max(x) AND min(y) < max(y)") & (denominator > 0)
    return (
        encoded_outcomes.select(
            loan_count().alias("loans"), F.expr(f"inline(array({pairs_sql}))")
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            F.sum(weight).alias("loan_count"),
            F.when(has_variance, clamp(co_moment(x, y) / denominator, -1.0, 1.0)).alias(
                "correlation"
            ),
        )
    )
