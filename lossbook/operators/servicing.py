"""Processing of servicing messages, which update a loan's balance, collateral or arrears as of an event time.

Messages can be late, duplicated or partial. Each field therefore takes its own latest non-null value by event
time and message ID, so the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.impairment import arrears_class, default_flag
from lossbook.functions.numeric import safe_divide
from lossbook.operators.joins import lookup
from lossbook.operators.ordering import with_previous_value
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.sizes import sized_join

REPORTED_FIELDS = ("current_balance", "collateral_value", "days_past_due")

# A message counts as late if it is received more than this many hours after its event time.
LATE_AFTER_HOURS = 24


def get_latest_reported_values(updates: DataFrame) -> DataFrame:
    """Return ``reported``, a struct of each field's latest non-null value, and ``last_event_time`` per loan code."""
    return (
        updates.filter("loan_code IS NOT NULL")
        .groupBy("loan_code")
        .agg(
            _latest_values_agg(REPORTED_FIELDS).alias("reported"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def with_reported_values(
    loans: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Apply the non-null values in ``reported``, recomputing the default flag if arrears were reported."""
    updated_values = {
        name: F.coalesce(f"reported.{name}", name) for name in REPORTED_FIELDS
    }
    is_defaulted = F.coalesce(
        default_flag(F.col("reported.days_past_due"), policy), "is_defaulted"
    )
    return loans.withColumns({**updated_values, "is_defaulted": is_defaulted}).drop(
        "reported"
    )


def with_opening_values(loans: DataFrame, opening_values: DataFrame) -> DataFrame:
    """Restore loan values from before any updates were merged. ``opening_values`` covers the loans that changed."""
    fields = [name for name in opening_values.columns if name != "loan_id"]
    joined_df = sized_join(
        loans,
        opening_values.select("loan_id", F.struct(*fields).alias("opening")),
        "loan_id",
        "left",
    )
    return joined_df.withColumns(
        {name: F.coalesce(f"opening.{name}", name) for name in fields}
    ).drop("opening")


def with_message_counts(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``update_count``, the number of distinct messages per loan, and their ``last_event_time``."""
    update_stats = updates.groupBy("loan_code").agg(
        F.count_distinct("update_id").alias("update_count"),
        F.max("event_time").alias("last_event_time"),
    )
    return sized_join(loans, update_stats, "loan_code", "left").fillna(
        {"update_count": 0}
    )


def get_loans_as_of(
    loans: DataFrame,
    updates: DataFrame,
    dates: Sequence[date],
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return a snapshot of each loan per ``calc_date``, with updates applied through the end of that day."""
    return with_reported_values(
        sized_join(
            loans,
            _aggregate_reports_by_date(updates, dates, REPORTED_FIELDS),
            "loan_code",
            "left",
        )
        .select("*", F.posexplode(F.lit(list(dates))).alias("_place", "calc_date"))
        .withColumn("reported", F.expr("reports[_place]"))
        .drop("reports", "_place"),
        policy,
    )


def compute_roll_rates(
    loans: DataFrame,
    updates: DataFrame,
    month_ends: Sequence[date],
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the loan count and roll rate for each arrears class transition between consecutive month ends."""
    arrears_classes = [
        arrears_class(
            F.expr(f"coalesce(reports[{i}].days_past_due, days_past_due)"), policy
        ).alias(f"at_{i}")
        for i in range(len(month_ends))
    ]
    transitions_sql = ", ".join(
        f"struct(DATE '{month_end}' AS month_end, at_{i} AS from_class, at_{i + 1} AS to_class)"
        for i, month_end in enumerate(month_ends[1:])
    )
    from_class_total = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_class")
    )
    return (
        sized_join(
            loans,
            _aggregate_reports_by_date(updates, month_ends, ["days_past_due"]),
            "loan_code",
            "left",
        )
        .groupBy(*arrears_classes)
        .count()
        .selectExpr(f"inline(array({transitions_sql}))", "count")
        .groupBy("month_end", "from_class", "to_class")
        .agg(F.sum("count").alias("loan_count"))
        .withColumn("roll_rate", safe_divide(F.col("loan_count"), from_class_total))
    )


def get_arrears_reports(updates: DataFrame) -> DataFrame:
    """Return the distinct messages with non-null ``loan_code`` and ``days_past_due``."""
    reports = updates.filter("loan_code IS NOT NULL AND days_past_due IS NOT NULL")
    return reports.select(
        "update_id", "loan_code", "event_time", "days_past_due"
    ).distinct()


def detect_default_alerts(
    reports: DataFrame, loans: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Detect default and cure transitions, given each loan's full history from :func:`get_arrears_reports`."""
    is_defaulted = F.col("days_past_due") >= policy.default_days
    crosses_threshold = (F.col("previous_days") >= policy.default_days) != is_defaulted
    lagged_reports = with_previous_value(
        reports,
        "loan_code",
        ["event_time", "update_id"],
        "days_past_due",
        "previous_days",
    )
    stored_arrears = loans.selectExpr("loan_code", "days_past_due AS stored_days")
    candidates = lagged_reports.filter(
        F.col("previous_days").isNull() | crosses_threshold
    )
    return (
        lookup(candidates, stored_arrears, "loan_code", "update_id", keys_like=reports)
        .withColumn("previous_days", F.coalesce("previous_days", "stored_days"))
        .filter(crosses_threshold)
        .withColumn("alert", F.when(is_defaulted, "default").otherwise("cure"))
        .select(
            "update_id",
            "loan_code",
            "event_time",
            "alert",
            "previous_days",
            "days_past_due",
        )
    )


def aggregate_daily_arrears(
    messages: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate message volume, reported arrears and late arrivals by event date. Expects deduplicated messages."""
    days_past_due = F.col("days_past_due")
    return messages.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count("*").alias("message_count"),
        F.count_if(days_past_due >= policy.arrears_days).alias(
            f"past_{policy.arrears_days}_count"
        ),
        F.count_if(days_past_due >= policy.default_days).alias(
            f"past_{policy.default_days}_count"
        ),
        F.max(days_past_due).alias("max_days_past_due"),
        F.expr(
            f"count_if(received_at > event_time + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_count"
        ),
    )


def _aggregate_reports_by_date(
    updates: DataFrame, dates: Sequence[date], fields: Sequence[str]
) -> DataFrame:
    """Build a ``reports`` array per loan code with the latest values as of each date, in a single aggregation."""
    reports = F.array(
        *(_latest_values_agg(fields, until=as_of_date) for as_of_date in dates)
    )
    return (
        updates.filter("loan_code IS NOT NULL")
        .groupBy("loan_code")
        .agg(reports.alias("reports"))
    )


def _latest_values_agg(fields: Sequence[str], until: date | None = None) -> Column:
    """Aggregate each field's latest non-null value into a struct, up to and including the date ``until``."""
    date_filter_sql = f"to_date(event_time) <= DATE '{until}'" if until else "true"
    latest_value_exprs = (
        f"max_by({name}, IF({name} IS NOT NULL AND {date_filter_sql}, struct(event_time, update_id), NULL)) AS {name}"
        for name in fields
    )
    return F.expr(f"struct({', '.join(latest_value_exprs)})")
