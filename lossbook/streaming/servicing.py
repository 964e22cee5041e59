"""Streams on servicing messages: live provisions, default alerts and daily arrears figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lossbook.operators import servicing
from lossbook.operators.joins import filter_by_batch_keys
from lossbook.operators.portfolio import scored_loans
from lossbook.operators.provisioning import compute_provisions
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.schemas import (
    BIGINT,
    BORROWERS,
    DATE,
    INT,
    LOAN_PROVISION_COLUMNS,
    LOAN_UPDATES,
    LOANS,
    PREDICTIONS,
    TEXT,
    TIMESTAMP,
    Table,
)
from lossbook.sources.sizes import sized_join
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.runner import (
    start_upsert_stream,
    start_stream,
    deduplicate_stream,
)

LIVE_PROVISIONS = Table(
    "live_provisions",
    dict(loan_id=BIGINT, last_event_time=TIMESTAMP, **LOAN_PROVISION_COLUMNS),
    key=("loan_id",),
)
_MESSAGE_COLUMNS = LOAN_UPDATES.pick("update_id", "loan_code", "event_time")
ARREARS_REPORTS = Table(
    "arrears_reports", dict(_MESSAGE_COLUMNS, days_past_due=INT), key=("update_id",)
)
DEFAULT_ALERTS = Table(
    "default_alerts",
    dict(_MESSAGE_COLUMNS, alert=TEXT, previous_days=INT, days_past_due=INT),
    key=("update_id",),
)
DAILY_ARREARS = Table(
    "daily_arrears",
    dict(
        event_date=DATE,
        message_count=BIGINT,
        past_30_count=BIGINT,
        past_90_count=BIGINT,
        max_days_past_due=INT,
        late_count=BIGINT,
    ),
    key=("event_date",),
)


def start_provision_refresh(
    warehouse: Warehouse,
    updates: DataFrame,
    policy: ProvisionPolicy = STANDARD_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute a loan's stage and provision on each update. Per-loan state holds the latest value of each field."""
    warehouse.require(LOANS, BORROWERS, PREDICTIONS)

    def refresh_provisions(latest_values: DataFrame, _: int) -> None:
        existing = filter_by_batch_keys(
            warehouse.read(LOANS), latest_values, "loan_code"
        )
        borrowers = filter_by_batch_keys(
            warehouse.read(BORROWERS).select("borrower_id", "borrower_code"),
            existing,
            "borrower_id",
        )
        predictions = filter_by_batch_keys(
            warehouse.read(PREDICTIONS), borrowers, "borrower_code"
        )
        loans = servicing.with_reported_values(
            sized_join(existing, latest_values, "loan_code"), policy
        )
        warehouse.upsert(
            LIVE_PROVISIONS,
            compute_provisions(scored_loans(loans, borrowers, predictions), policy),
        )

    return start_stream(
        warehouse,
        "provision_refresh",
        servicing.get_latest_reported_values(updates),
        refresh_provisions,
        every,
    )


def start_default_alerts(
    warehouse: Warehouse,
    updates: DataFrame,
    policy: ProvisionPolicy = STANDARD_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the messages that moved a loan into or out of default.

    A late message can add or retract alerts anywhere in a loan's history, so all reports are retained. They are stored
    in a table because per-loan state could grow too large. Each batch recomputes alerts for the affected loans.
    """
    warehouse.require(LOANS)

    def recompute_alerts(batch_df: DataFrame, _: int) -> None:
        reports = servicing.get_arrears_reports(batch_df)
        warehouse.insert_absent(ARREARS_REPORTS, reports)
        history = filter_by_batch_keys(
            warehouse.read(ARREARS_REPORTS), reports, "loan_code"
        )
        loans = filter_by_batch_keys(
            warehouse.read(LOANS).select("loan_code", "days_past_due"),
            reports,
            "loan_code",
        )
        alerts = servicing.detect_default_alerts(history, loans, policy)
        warehouse.replace_keys(
            DEFAULT_ALERTS, reports.select("loan_code").distinct(), alerts
        )

    return start_stream(
        warehouse,
        "default_alerts",
        ARREARS_REPORTS.conform(updates),
        recompute_alerts,
        every,
    )


def start_daily_arrears(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain message counts, arrears metrics and late-arrival counts per event date."""
    messages = deduplicate_stream(
        updates.select("update_id", "event_time", "days_past_due", "received_at"),
        "update_id",
    )
    return start_upsert_stream(
        warehouse, DAILY_ARREARS, servicing.aggregate_daily_arrears(messages), every
    )
