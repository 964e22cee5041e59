"""Predictive power of features: information value (IV), weight-of-evidence (WoE) tables and WoE encoding.

``outcomes`` DataFrames contain the feature columns, ``good_count`` and ``bad_count``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lossbook.functions import evidence
from lossbook.functions.numeric import step_function
from lossbook.operators.joins import lookup
from lossbook.operators.portfolio import join_loans_with_borrowers
from lossbook.policy import MODEL_FEATURES, WOE_SUFFIX, FeatureSet
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.scratch import materialize_summary

# Ascending bin edges for each numeric feature. A value equal to an edge belongs to the bin above it.
CutPoints = Mapping[str, Sequence[Decimal]]

# Features whose binned information value is below this threshold are too weak to include in the model.
MIN_INFORMATION_VALUE = 0.02


def with_outcome_counts(loans: DataFrame) -> DataFrame:
    """Add ``good_count`` and ``bad_count`` to loan-level rows."""
    return loans.withColumns(evidence.loan_outcome_columns())


def collect_analyst_cut_points(
    feature_cuts: DataFrame, features: FeatureSet = MODEL_FEATURES
) -> CutPoints:
    """Collect each numeric feature's sorted, distinct cut points from a table of ``feature_name`` and ``cut_value``."""
    per_feature = feature_cuts.filter(
        F.col("feature_name").isin(*features.numeric)
    ).groupBy("feature_name")
    cut_points = dict(
        per_feature.agg(F.sort_array(F.collect_set("cut_value"))).collect()
    )
    return {name: cut_points.get(name, []) for name in features.numeric}


def value_counts(
    outcomes: DataFrame, features: FeatureSet = MODEL_FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Count good and bad loans for every value of every feature in a single aggregation.

    Numeric values are returned in ``value``, rounded to four decimals, and categorical values in ``category``.
    """
    when_clauses = " ".join(
        f"WHEN grouping(`{name}`) = 0 THEN '{name}'" for name in features.names
    )
    numeric_cols_sql = "".join(f"`{name}`, " for name in features.numeric)
    categorical_cols_sql = "".join(f"`{name}`, " for name in features.categorical)
    return (
        outcomes.groupingSets(
            [[name, *by] for name in features.names], *features.names, *by
        )
        .agg(
            F.expr(f"CASE {when_clauses} END AS feature_name"), *evidence.outcome_sums()
        )
        .selectExpr(
            "feature_name",
            f"CAST(coalesce({numeric_cols_sql}NULL) AS decimal(18,4)) AS value",
            f"CAST(coalesce({categorical_cols_sql}NULL) AS string) AS category",
            *by,
            "good_count",
            "bad_count",
        )
    )


def portfolio_value_counts(
    loans: DataFrame, borrowers: DataFrame, features: FeatureSet = MODEL_FEATURES
) -> DataFrame:
    """Compute :func:`value_counts` for loans with a matching borrower, scanning each table once."""
    return value_counts(
        with_outcome_counts(join_loans_with_borrowers(loans, borrowers)), features
    )


def information_values(counts: DataFrame) -> DataFrame:
    """Compute each feature's IV and strength label, treating every row of :func:`value_counts` as a group.

    Without binning, a high-cardinality feature scores high even if it is noise. Use
    :func:`rank_features` for feature selection.
    """
    return (
        counts.groupBy("feature_name")
        .agg(
            F.count("*").alias("value_count"),
            evidence.divergence(F.col("good_count"), F.col("bad_count")).alias(
                "information_value"
            ),
        )
        .withColumn(
            "predictive_power", evidence.iv_strength(F.col("information_value"))
        )
    )


def bin_numeric_features(df: DataFrame, cut_points: CutPoints) -> DataFrame:
    """Replace each numeric value with its bin's representative value."""
    return df.withColumns(
        {
            name: step_function(name, edges, _get_bin_representatives(edges))
            for name, edges in cut_points.items()
        }
    )


def woe_table(
    outcomes: DataFrame, cut_points: CutPoints, features: FeatureSet = MODEL_FEATURES
) -> DataFrame:
    """Compute the bounds, counts, WoE and IV contribution of every non-empty bin.

    Numeric bins are labelled by their zero-based index. Each category is its own bin, labelled by its value.
    Nulls are not assigned to a bin.
    """
    intervals = create_local_dataframe(
        outcomes.sparkSession,
        [
            (name, representative, str(bin_index), lower, upper)
            for name, edges in cut_points.items()
            for bin_index, (representative, lower, upper) in enumerate(
                zip(
                    _get_bin_representatives(edges),
                    [None, *edges],
                    [*edges, None],
                    strict=True,
                )
            )
        ],
        "feature_name string, value decimal(18,4), bin string, lower_bound decimal(14,4), upper_bound decimal(14,4)",
    )
    counts = materialize_summary(
        value_counts(bin_numeric_features(outcomes, cut_points), features).dropna(
            how="all", subset=["value", "category"]
        )
    )
    goods = evidence.smooth_count(F.col("good_count"))
    bads = evidence.smooth_count(F.col("bad_count"))
    feature_totals = counts.groupBy("feature_name").agg(
        F.sum(goods).alias("all_goods"), F.sum(bads).alias("all_bads")
    )
    total_goods = F.col("all_goods")
    total_bads = F.col("all_bads")
    woe = evidence.weight_of_evidence(goods, bads, total_goods, total_bads)
    return (
        counts.join(F.broadcast(feature_totals), "feature_name")
        .join(intervals, ["feature_name", "value"], "left")
        .select(
            "feature_name",
            F.coalesce("bin", "category").alias("bin"),
            "lower_bound",
            "upper_bound",
            "good_count",
            "bad_count",
            woe.alias("woe"),
            ((goods / total_goods - bads / total_bads) * woe).alias("bin_iv"),
        )
    )


def rank_features(bins: DataFrame, min_iv: float = MIN_INFORMATION_VALUE) -> DataFrame:
    """Rank the features of a :func:`woe_table` by binned IV and flag those that reach ``min_iv``."""
    rank = F.row_number().over(
        Window.orderBy(F.desc("information_value"), "feature_name")
    )
    return (
        bins.groupBy("feature_name")
        .agg(
            F.count("*").cast("int").alias("bin_count"),
            F.sum("bin_iv").alias("information_value"),
        )
        .withColumns(
            {"iv_rank": rank, "selected": F.col("information_value") >= min_iv}
        )
    )


def encode(
    df: DataFrame,
    bins: DataFrame,
    features: FeatureSet = MODEL_FEATURES,
    spread_by: str = "loan_id",
) -> DataFrame:
    """Replace each feature with ``<feature>_woe``, the WoE of its bin.

    Values with no matching bin get a neutral WoE of 0 and are counted per row in ``unseen_count``. Numeric
    bins are inlined as one expression per feature. Categories have unbounded cardinality, so they are joined.
    """
    intervals = bins.filter(F.col("feature_name").isin(*features.numeric)).collect()
    df = df.withColumns(
        {
            name
            + WOE_SUFFIX: _interval_woe(
                name, [row for row in intervals if row.feature_name == name]
            )
            for name in features.numeric
        }
    )
    for name in features.categorical:
        category_woe = (
            bins.filter(F.col("feature_name") == name)
            .select("bin", "woe")
            .toDF(name, name + WOE_SUFFIX)
        )
        df = lookup(df, category_woe, name, spread_by, "left")
    passthrough_cols = [
        f"`{name}`"
        for name in df.columns
        if name not in (*features.names, *features.encoded)
    ]
    woe_exprs = [f"coalesce(`{name}`, 0D) AS `{name}`" for name in features.encoded]
    unseen_count_expr = " + ".join(
        f"int(`{name}` IS NULL)" for name in features.encoded
    )
    return df.selectExpr(
        *passthrough_cols, *woe_exprs, f"{unseen_count_expr} AS unseen_count"
    )


def _get_bin_representatives(edges: Sequence[Decimal]) -> list[Decimal]:
    """Return one value per bin: its lower edge, or a value below all edges for the first bin."""
    return [edges[0] - 1, *edges] if edges else [Decimal(0)]


def _interval_woe(feature_name: str, intervals: Sequence[Row]) -> Column:
    """Return the ``woe`` of the interval containing the feature's value, or null if no interval contains it."""
    edges = sorted(
        {edge for row in intervals for edge in (row.lower_bound, row.upper_bound)}
        - {None}
    )
    woe_by_lower_bound = {row.lower_bound: row.woe for row in intervals}
    return step_function(
        feature_name, edges, [woe_by_lower_bound.get(lower) for lower in [None, *edges]]
    )
