"""Approximate aggregates from mergeable sketches: a single pass, with shuffle size independent of portfolio size."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.evidence import is_bad
from lossbook.operators.discrimination import rank_measures
from lossbook.policy import MODEL_FEATURES, STANDARD_POLICY, FeatureSet, ProvisionPolicy

PERCENTILES = tuple(range(2, 100, 2))
QUANTILE_LEVELS = tuple(map(Decimal, ("0.500", "0.900", "0.990", "0.999")))

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
ACCURACY = 5_000
TAIL_ACCURACY = 20_000

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def estimate_feature_quantiles(
    loans: DataFrame,
    features: FeatureSet = MODEL_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of every numeric feature. Results are observed values, not interpolated."""
    levels = [percentile / 100 for percentile in percentiles]
    map_entries_sql = ", ".join(
        f"'{name}', CAST({_quantiles_sql(name, levels, ACCURACY)} AS array<decimal(14,4)>)"
        for name in features.numeric
    )
    percentiles_sql = ", ".join(map(str, percentiles))
    return (
        loans.selectExpr(
            "count(*) AS loan_count", f"map({map_entries_sql}) AS sketches"
        )
        .selectExpr("loan_count", "explode(sketches) AS (feature_name, cuts)")
        .selectExpr("*", "posexplode(cuts) AS (place, cut_value)")
        .selectExpr(
            "feature_name",
            f"array({percentiles_sql})[place] AS percent_point",
            "loan_count",
            "cut_value",
        )
    )


def estimate_ecl_quantiles(
    provisions: DataFrame, levels: Sequence[Decimal] = QUANTILE_LEVELS
) -> DataFrame:
    """Estimate EAD and ECL quantiles per stage. Results are observed values, not interpolated."""
    return (
        provisions.groupBy("ifrs9_stage")
        .agg(
            F.count("*").alias("loan_count"),
            F.expr(f"{_quantiles_sql('ead', levels, TAIL_ACCURACY)} AS eads"),
            F.expr(f"{_quantiles_sql('ecl_amount', levels, TAIL_ACCURACY)} AS ecls"),
        )
        .select(
            "*",
            F.posexplode(F.lit(list(levels)).cast("array<decimal(4,3)>")).alias(
                "place", "quantile_level"
            ),
        )
        .selectExpr(
            "ifrs9_stage",
            "quantile_level",
            "loan_count",
            "eads[place] AS ead_value",
            "ecls[place] AS ecl_value",
        )
    )


def estimate_discrimination(
    scored_loans: DataFrame, group_col: str = "model_type", num_quantiles: int = 1000
) -> DataFrame:
    """Estimate AUC, Gini and KS per group without sorting the loans.

    The PD distributions of good and bad loans are approximated by evenly spaced quantiles. These are
    observed PDs, so ties are preserved. The error in AUC and KS is at most ``1 / num_quantiles + 2 / ACCURACY``.
    """
    pd_col = F.col("pd_12m").cast("double")
    levels = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    good_quantiles_sql, bad_quantiles_sql = (
        _quantiles_sql(name, levels, ACCURACY) for name in ("good_pd", "bad_pd")
    )
    group_keys = [group_col, "loan_count", "all_bads"]
    quantile_counts = (
        scored_loans.withColumns(
            {"good_pd": F.when(~is_bad(), pd_col), "bad_pd": F.when(is_bad(), pd_col)}
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("loan_count"),
            F.count("bad_pd").alias("all_bads"),
            F.expr(
                f"map(false, {good_quantiles_sql}, true, {bad_quantiles_sql}) AS sketches"
            ),
        )
        .selectExpr(*group_keys, "explode(sketches) AS (bad, pds)")
        .selectExpr(*group_keys, "bad", "explode(pds) AS pd_12m")
        .groupBy(*group_keys, "pd_12m")
        .agg(
            F.expr("count_if(NOT bad) AS good_count"),
            F.expr("count_if(bad) AS bad_count"),
        )
    )
    group_window = Window.partitionBy(group_col)
    totals = {}
    for count_col in ("good_count", "bad_count"):
        totals[f"running_{count_col}"] = F.sum(count_col).over(
            group_window.orderBy("pd_12m")
        )
        totals[f"overall_{count_col}"] = F.sum(count_col).over(group_window)
    metrics = (
        quantile_counts.withColumns(totals).groupBy(*group_keys).agg(*rank_measures())
    )
    return metrics.withColumnRenamed("all_bads", "bad_count")


def estimate_distinct_borrowers(
    loans: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate distinct borrower counts per origination quarter: total, in arrears and cumulative."""
    arrears_borrower_id = F.when(
        F.col("days_past_due") >= policy.arrears_days, F.col("borrower_id")
    )
    # The unpartitioned window is cheap because there is only one row per quarter.
    cumulative_sketch = F.hll_union_agg("borrowers").over(
        Window.orderBy("quarter_start")
    )
    return (
        loans.filter("borrower_id IS NOT NULL")
        .groupBy(F.trunc("origination_date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("loan_count"),
            F.hll_sketch_agg("borrower_id", _SKETCH_BITS).alias("borrowers"),
            F.hll_sketch_agg(arrears_borrower_id, _SKETCH_BITS).alias("in_arrears"),
        )
        .select(
            "quarter_start",
            "loan_count",
            F.hll_sketch_estimate("borrowers").alias("borrower_count"),
            F.hll_sketch_estimate("in_arrears").alias("arrears_borrower_count"),
            F.hll_sketch_estimate(cumulative_sketch).alias("borrowers_to_date"),
        )
    )


def _quantiles_sql(
    column: str, levels: Sequence[float | Decimal], accuracy: int
) -> str:
    levels_sql = ", ".join(f"{level}D" for level in levels)
    return f"percentile_approx(`{column}`, array({levels_sql}), {accuracy})"
