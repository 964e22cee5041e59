"""End-to-end pipelines from feeds to published views, using either a newly trained model or external scores."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from lossbook.jobs.base import job, log
from lossbook.jobs.features import build_woe_dataset
from lossbook.jobs.load import load_borrowers, load_loans, load_portfolio
from lossbook.jobs.predictions import merge_scores, train_and_score
from lossbook.jobs.provisions import provision_book
from lossbook.jobs.publish import publish_views
from lossbook.jobs.restart import journal_folder
from lossbook.models.boosted import STANDARD_BOOSTING, Boosting
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.schemas import WOE_DATASET
from lossbook.sources.warehouse import Warehouse


@job
def full_run(
    warehouse: Warehouse,
    borrower_feed: DataFrame,
    loan_feed: DataFrame,
    run_date: date,
    policy: ProvisionPolicy = STANDARD_POLICY,
    database: str | None = None,
    run_id: str | None = None,
    benchmark: Boosting | None = STANDARD_BOOSTING,
    monotone: bool = False,
    train_only: bool = False,
) -> None:
    """Load, encode, train and score, provision and publish.

    ``monotone`` and ``train_only`` control binning, as in the feature job. With a ``run_id``, a restart skips the
    stages already completed under that id.
    """
    stages = {
        "load": lambda: load_portfolio(warehouse, borrower_feed, loan_feed),
        "features": lambda: _build_or_reuse_dataset(warehouse, monotone, train_only),
        "model": lambda: train_and_score(warehouse, run_date, benchmark=benchmark),
        "provisions": lambda: provision_book(warehouse, run_date, policy),
    }
    _run_stages(warehouse, stages, run_id)
    publish_views(warehouse, database)


@job
def period_end_run(
    warehouse: Warehouse,
    borrower_feed: DataFrame,
    loan_feed: DataFrame,
    score_feed: DataFrame,
    run_date: date,
    policy: ProvisionPolicy = STANDARD_POLICY,
    database: str | None = None,
    run_id: str | None = None,
) -> None:
    """Load, merge external scores, provision and publish.

    Every stage is idempotent, so an interrupted run is safe to retry. With a ``run_id``, stages already
    completed under that id are skipped, and any loans or snapshot already written from the same inputs
    are committed without being recomputed.
    """
    stages = {
        "borrowers": lambda: load_borrowers(warehouse, borrower_feed),
        "loans": lambda: load_loans(warehouse, loan_feed, run_id),
        "scores": lambda: merge_scores(warehouse, score_feed, run_date),
        "provisions": lambda: provision_book(
            warehouse, run_date, policy, run_id=run_id
        ),
    }
    _run_stages(warehouse, stages, run_id)
    publish_views(warehouse, database)


def _run_stages(
    warehouse: Warehouse, stages: Mapping[str, Callable[[], None]], run_id: str | None
) -> None:
    journal_dir = journal_folder(warehouse, run_id)
    completed_stages = warehouse.files.names(journal_dir) if run_id else []
    for name, run_stage in stages.items():
        if name in completed_stages:
            log.info("Run %s has already completed stage '%s'", run_id, name)
            continue
        run_stage()
        if run_id:
            warehouse.files.create_text(f"{journal_dir}/{name}", "")


def _build_or_reuse_dataset(
    warehouse: Warehouse, monotone: bool, train_only: bool
) -> None:
    """Build the WoE dataset. On failure, fall back to the previous one, if any, so provisioning can still run."""
    try:
        build_woe_dataset(warehouse, monotone, train_only)
    except Exception:
        if not warehouse.exists(WOE_DATASET):
            raise
        log.warning(
            "The feature stage failed; going on with %s",
            warehouse.location(WOE_DATASET),
            exc_info=True,
        )
