"""Dashboard metrics that are computed from the stored snapshot and not published as views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.impairment import STAGE_NAMES, is_impaired
from lossbook.functions.numeric import money_sum
from lossbook.operators.joins import lookup
from lossbook.operators.provisioning import coverage_ratio, provision_aggregates
from lossbook.sources.sizes import sized_join


def staging_matrix(
    snapshot: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    segment_col: str = "employment_status",
) -> DataFrame:
    """Aggregate loan count, exposure and provision by borrower segment, pivoted into three columns per stage."""
    stage = F.col("ifrs9_stage")
    aggregates = []
    for stage_number in STAGE_NAMES:
        in_stage = stage == stage_number
        aggregates += [
            F.count_if(in_stage).alias(f"loans_stage{stage_number}"),
            money_sum(F.when(in_stage, F.col("ead"))).alias(f"ead_stage{stage_number}"),
            money_sum(F.when(in_stage, F.col("ecl_amount"))).alias(
                f"ecl_stage{stage_number}"
            ),
        ]
    staged_loans = sized_join(
        snapshot.filter(stage.isin(*STAGE_NAMES)),
        loans.select("loan_id", "borrower_id"),
        "loan_id",
    )
    segments = borrowers.select("borrower_id", segment_col)
    return (
        lookup(staged_loans, segments, "borrower_id", "loan_id", keys_like=loans)
        .groupBy(segment_col)
        .agg(*aggregates)
    )


def portfolio_totals(snapshot: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row of summary metrics for the entire snapshot."""
    loan_count, *amounts = provision_aggregates()
    return (
        sized_join(snapshot, loans.select("loan_id", "borrower_id"), "loan_id", "left")
        .agg(
            loan_count,
            F.count_distinct("borrower_id").alias("borrower_count"),
            *amounts,
            money_sum(F.when(is_impaired(F.col("ifrs9_stage")), F.col("ead"))).alias(
                "impaired_ead"
            ),
        )
        .withColumn("coverage_ratio_pct", 100 * coverage_ratio())
    )
