"""Load new borrowers and loans. Loads are append-only, and invalid records are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.jobs.base import alongside, job
from lossbook.jobs.restart import Prepared, write_once
from lossbook.operators import loading
from lossbook.operators.merging import highest_id
from lossbook.operators.ordering import add_sequential_ids
from lossbook.operators.validation import BORROWER_RULES
from lossbook.sources.schemas import (
    BORROWERS,
    LOANS,
    REJECTED_BORROWERS,
    REJECTED_LOANS,
    Table,
)
from lossbook.sources.scratch import materialize
from lossbook.sources.warehouse import Manifest, Warehouse


@job
def load_borrowers(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append new borrowers from the feed, creating the table if it does not exist."""
    rejected_df = loading.get_rejected_messages(BORROWER_RULES.screen(feed)).distinct()
    with alongside(
        warehouse, lambda: warehouse.insert_absent(REJECTED_BORROWERS, rejected_df)
    ):
        new_borrowers_df = loading.get_new_borrowers(feed, warehouse.read(BORROWERS))
        warehouse.commit(
            BORROWERS, _write_new_rows(warehouse, BORROWERS, new_borrowers_df)
        )


@job
def load_loans(
    warehouse: Warehouse, feed: DataFrame, run_id: str | None = None
) -> None:
    """Append new loans from the feed, linking each to an existing borrower.

    With a ``run_id``, a restart reuses the loans already written by the interrupted run.
    """

    def prepare_loans() -> Prepared:
        borrowers_df = warehouse.read(BORROWERS).select("borrower_code", "borrower_id")
        validated_df = materialize(loading.validate_loans(feed, borrowers_df))
        with alongside(
            warehouse,
            lambda: warehouse.insert_absent(
                REJECTED_LOANS, loading.get_rejected_messages(validated_df)
            ),
        ):
            return Prepared(
                _write_new_rows(
                    warehouse,
                    LOANS,
                    loading.get_new_loans(validated_df, warehouse.read(LOANS)),
                )
            )

    write_once(warehouse, LOANS, prepare_loans, run_id, inputs=[feed, BORROWERS])


@job
def load_portfolio(
    warehouse: Warehouse, borrower_feed: DataFrame, loan_feed: DataFrame
) -> None:
    """Load borrowers before loans, so that a loan can reference a borrower from the same batch."""
    load_borrowers(warehouse, borrower_feed)
    load_loans(warehouse, loan_feed)


def get_max_portfolio_id(warehouse: Warehouse) -> int:
    """Return the maximum id across the borrower and loan tables.

    New ids start above it, so a new borrower is never linked to a deleted borrower's orphaned loans.
    """
    loan_ids_df = warehouse.read(LOANS).select(F.greatest("loan_id", "borrower_id"))
    return highest_id(warehouse.read(BORROWERS).select("borrower_id"), loan_ids_df)


def _write_new_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> Manifest:
    """Write new rows with sequential ids and ``created_at``. Commit the returned manifest to make them visible."""
    with_ids_df = add_sequential_ids(
        df, table.id_column, after=get_max_portfolio_id(warehouse)
    )
    return warehouse.prepare_append(
        table, with_ids_df.withColumn("created_at", F.localtimestamp())
    )
