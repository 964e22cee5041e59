"""Time to first default: default rates by calendar month and cumulative defaults by months on book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions import scoring
from lossbook.functions.numeric import clamp
from lossbook.sources.scratch import materialize
from lossbook.sources.sizes import sized_join


def with_time_at_risk(
    loans: DataFrame, defaults: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return loans originated by the cutoff, with ``first_month`` and ``last_month`` at risk and a ``defaulted`` flag.

    Months are indexed from January 1970. A loan is at risk until its first default; defaults that are undated,
    before origination or after ``cutoff_date`` are ignored. A loan's distinct default dates are bounded by the
    calendar, so map-side deduplication shrinks hot keys before the shuffle.
    """
    observed_defaults = defaults.filter(F.col("default_date") <= cutoff_date)
    default_dates = observed_defaults.groupBy("loan_id").agg(
        F.collect_set("default_date").alias("default_dates")
    )
    first_default = F.array_min(
        F.filter(
            "default_dates",
            lambda default_date: default_date >= F.col("origination_date"),
        )
    )
    return (
        sized_join(
            loans.filter(F.col("origination_date") <= cutoff_date),
            default_dates,
            "loan_id",
            "left",
        )
        .withColumns(
            {
                "first_month": _month_number(F.col("origination_date")),
                "last_month": _month_number(
                    F.coalesce(first_default, F.lit(cutoff_date))
                ),
                "defaulted": first_default.isNotNull(),
            }
        )
        .drop("default_dates")
    )


def monthly_defaults(loans_at_risk: DataFrame) -> DataFrame:
    """Return ``month_start``, ``at_risk_count`` and ``default_count`` for each month with at least one loan at risk.

    Each loan is counted once on entry and once on exit instead of being exploded to one row per month. The running
    sum then covers at most one row per calendar month.
    """
    deltas_expr = "stack(3, first_month, 1, 0, last_month, 0, int(defaulted), last_month + 1, -1, 0)"
    month_window = Window.orderBy("month")
    return (
        loans_at_risk.selectExpr(f"{deltas_expr} AS (month, change, defaults)")
        .groupBy("month")
        .agg(F.sum("change").alias("change"), F.sum("defaults").alias("defaults"))
        .withColumns(
            {
                "at_risk_count": F.sum("change").over(month_window),
                "next_change": F.lead("month").over(month_window),
            }
        )
        .filter("at_risk_count > 0")
        .selectExpr("*", "explode(sequence(month, next_change - 1)) AS shown")
        .selectExpr(
            "add_months(DATE '1970-01-01', shown) AS month_start",
            "at_risk_count",
            "IF(shown = month, defaults, 0) AS default_count",
        )
    )


def default_curves(scored_loans_at_risk: DataFrame) -> DataFrame:
    """Compute observed (Kaplan-Meier) and predicted cumulative default rates per score band and month on book.

    Loans are pre-aggregated by band, PD and duration, all of which have bounded cardinality.
    """
    cohorts = materialize(
        scored_loans_at_risk.groupBy(
            scoring.score_band().alias("score_band"),
            clamp(F.col("pd_12m"), 0, 1).cast("double").alias("pd"),
            F.expr("last_month - first_month AS duration"),
        ).agg(F.count("*").alias("loans"), F.count_if("defaulted").alias("defaults"))
    )
    max_durations = cohorts.groupBy("score_band").agg(
        F.max("duration").alias("longest")
    )
    predicted = (
        cohorts.groupBy("score_band", "pd")
        .agg(F.sum("loans").alias("loans"))
        .join(F.broadcast(max_durations), "score_band")
        .selectExpr("*", "explode(sequence(0, longest)) AS months_on_book")
        .groupBy("score_band", "months_on_book")
        .agg(
            F.expr(
                "sum(loans * (1 - pow(1 - pd, months_on_book / 12))) / sum(loans) AS model_pd"
            )
        )
    )
    exit_counts = cohorts.groupBy(
        "score_band", F.col("duration").alias("months_on_book")
    ).agg(F.sum("loans").alias("ending"), F.sum("defaults").alias("default_count"))
    asc_window, desc_window = (
        Window.partitionBy("score_band").orderBy(order("months_on_book"))
        for order in (F.asc, F.desc)
    )
    return (
        predicted.join(exit_counts, ["score_band", "months_on_book"], "left")
        .fillna({"default_count": 0})
        .withColumn("at_risk_count", F.sum("ending").over(desc_window))
        .withColumn(
            "observed_pd",
            1 - F.product(F.expr("1 - default_count / at_risk_count")).over(asc_window),
        )
        .select(
            "score_band",
            "months_on_book",
            "at_risk_count",
            "default_count",
            "observed_pd",
            "model_pd",
        )
    )


def _month_number(date_col: Column) -> Column:
    return 12 * (F.year(date_col) - 1970) + F.month(date_col) - 1
