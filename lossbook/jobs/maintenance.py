"""Maintenance jobs for loans and borrowers: servicing updates, deletes and compaction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lossbook.jobs.base import job
from lossbook.operators.joins import lookup
from lossbook.operators.servicing import (
    get_latest_reported_values,
    with_reported_values,
)
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.schemas import (
    APPLIED_UPDATES,
    BORROWERS,
    LOANS,
    OPENING_VALUES,
    ECL_SNAPSHOT,
    Table,
)
from lossbook.sources.scratch import materialize, materialize_if_large
from lossbook.sources.sizes import is_broadcastable, sized_join
from lossbook.sources.warehouse import Warehouse


@job
def apply_loan_updates(
    warehouse: Warehouse, updates: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> None:
    """Update each loan with its latest reported balance, collateral and arrears.

    The update history is retained, so batches may arrive out of order: an older update never overwrites a newer one.
    Each loan's values before its first update are also retained for backfills. Both are written before the loans
    table changes, so the next run can complete an interrupted one.
    """
    warehouse.require(LOANS)
    warehouse.insert_absent(
        APPLIED_UPDATES, updates.filter("loan_code IS NOT NULL").distinct()
    )
    loans_df = warehouse.read(LOANS)
    latest_df = materialize(get_latest_reported_values(warehouse.read(APPLIED_UPDATES)))
    joined_df = sized_join(
        loans_df, latest_df.drop("last_event_time"), "loan_code", "left"
    )
    if not is_broadcastable(latest_df):
        # This join shuffles the loans, so reuse its result for both writes.
        joined_df = materialize_if_large(joined_df)
    warehouse.insert_absent(OPENING_VALUES, joined_df.filter("reported IS NOT NULL"))
    warehouse.replace(LOANS, with_reported_values(joined_df, policy))


@job
def remove_borrowers(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the borrowers in ``requests``, cascading to their loans, snapshot rows, opening values and updates.

    Predictions are retained. Dependent rows are deleted first, so a rerun after an interruption can still
    use the borrower rows to find any that remain.
    """
    warehouse.require(BORROWERS, LOANS)
    borrowers_df = warehouse.read(BORROWERS)
    loans_df = warehouse.read(LOANS)
    codes_df = requests.select("borrower_code").distinct()
    borrower_ids_df = materialize(
        sized_join(borrowers_df, codes_df, "borrower_code", "left_semi").select(
            "borrower_id"
        )
    )
    # Materializing these keys gives them a known size, which usually avoids shuffling the dependent tables.
    loan_keys_df = materialize(
        lookup(loans_df, borrower_ids_df, "borrower_id", "loan_id", "left_semi").select(
            "loan_id", "loan_code"
        )
    )
    for table, join_key in (
        (ECL_SNAPSHOT, "loan_id"),
        (OPENING_VALUES, "loan_id"),
        (APPLIED_UPDATES, "loan_code"),
    ):
        if warehouse.exists(table):
            warehouse.replace(
                table,
                lookup(
                    warehouse.read(table),
                    loan_keys_df,
                    join_key,
                    table.id_column,
                    "left_anti",
                ),
            )
    warehouse.replace(
        LOANS, lookup(loans_df, borrower_ids_df, "borrower_id", "loan_id", "left_anti")
    )
    warehouse.replace(
        BORROWERS, sized_join(borrowers_df, borrower_ids_df, "borrower_id", "left_anti")
    )


@job
def compact_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Compact each table's small appends into a single directory. Must not run concurrently with other writers."""
    for table in filter(warehouse.exists, tables):
        warehouse.replace(table, warehouse.read(table))
