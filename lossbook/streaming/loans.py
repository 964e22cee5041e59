"""Streaming jobs that load incoming loans, score them and match them to new borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossbook.models.scorecard import Scorecard
from lossbook.operators import loading, matching
from lossbook.operators.joins import filter_by_batch_keys
from lossbook.operators.ordering import add_sequential_ids
from lossbook.policy import BORROWER_FEATURES
from lossbook.sources.schemas import (
    BIGINT,
    BORROWERS,
    DOUBLE,
    INT,
    LOANS,
    REJECTED_LOANS,
    SCORECARD,
    TEXT,
    TIMESTAMP,
    Table,
)
from lossbook.sources.scratch import materialize, materialize_if_large
from lossbook.sources.sizes import sized_join
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.runner import start_stream

# Lineage for each loan inserted by the stream: its current source message and that message's micro-batch.
LOAN_SOURCES = Table(
    "streamed_loan_sources",
    dict(loan_code=TEXT, feed_id=BIGINT, batch=BIGINT),
    key=("loan_code",),
)

STREAM_SCORECARD = Table("stream_scorecard", SCORECARD.columns, SCORECARD.key)
LOAN_SCORES = Table(
    "loan_scores",
    dict(
        feed_id=BIGINT,
        loan_code=TEXT,
        borrower_code=TEXT,
        pd_12m=DOUBLE,
        scorecard_points=INT,
    ),
    key=("feed_id",),
)

MATCHED_LOANS = Table(
    "matched_loans",
    dict(
        loan_feed_id=BIGINT,
        borrower_feed_id=BIGINT,
        loan_code=TEXT,
        borrower_code=TEXT,
        loan_received_at=TIMESTAMP,
        borrower_received_at=TIMESTAMP,
    ),
    key=("loan_feed_id", "borrower_feed_id"),
)
LOAN_ARRIVALS = Table(
    "loan_arrivals",
    MATCHED_LOANS.pick(
        "loan_feed_id", "loan_code", "borrower_code", "loan_received_at"
    ),
    key=("loan_feed_id",),
)
BORROWER_ARRIVALS = Table(
    "borrower_arrivals",
    MATCHED_LOANS.pick("borrower_feed_id", "borrower_code", "borrower_received_at"),
    key=("borrower_feed_id",),
)
UNMATCHED_LOANS = Table("unmatched_loans", LOAN_ARRIVALS.columns, LOAN_ARRIVALS.key)


def start_loan_load(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert new loans into the loan table as they arrive, and quarantine invalid messages.

    A loan inserted by this stream is overwritten by a valid message with a lower id, but keeps its ``loan_id``.
    Loans from any other source are never updated.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(
            loading.validate_loans(
                batch_df, _lookup_borrowers(warehouse, batch_df, "borrower_id")
            )
        )
        warehouse.insert_absent(
            REJECTED_LOANS, loading.get_rejected_messages(validated)
        )
        deduplicated = loading.deduplicate_valid_loans(validated)
        existing = filter_by_batch_keys(
            warehouse.read(LOANS).select("loan_id", "loan_code", "created_at"),
            batch_df,
            "loan_code",
        )
        sources = filter_by_batch_keys(
            warehouse.read(LOAN_SOURCES), batch_df, "loan_code"
        ).withColumnRenamed("feed_id", "standing_id")
        joined = sized_join(deduplicated, existing, "loan_code", "left")
        # The last condition recovers a batch that was interrupted between the two writes below.
        upsert_condition = f"loan_id IS NULL OR feed_id < standing_id OR (feed_id = standing_id AND batch = {batch_id})"
        upserts = sized_join(joined, sources, "loan_code", "left").filter(
            upsert_condition
        )
        max_id = warehouse.highest_id(LOANS)
        loans = add_sequential_ids(upserts, "new_id", after=max_id).withColumns(
            {
                "loan_id": F.coalesce("loan_id", "new_id"),
                "created_at": F.coalesce("created_at", F.localtimestamp()),
                "batch": F.lit(batch_id),
            }
        )
        warehouse.upsert(LOAN_SOURCES, loans)
        warehouse.upsert(LOANS, loans, ids_after=max_id)

    return start_stream(warehouse, "loan_load", feed, load_batch, every)


def start_loan_scoring(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score every valid loan message for an existing borrower using the saved scorecard.

    The stream snapshots the scorecard on its first start, so later refits do not affect it.
    """
    if not warehouse.exists(STREAM_SCORECARD):
        warehouse.require(SCORECARD)
        warehouse.replace(STREAM_SCORECARD, warehouse.read(SCORECARD))
    scorecard = Scorecard.load(warehouse, STREAM_SCORECARD)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        borrowers = _lookup_borrowers(warehouse, batch_df, *BORROWER_FEATURES)
        loans = loading.get_valid_loans(
            loading.validate_loans(
                batch_df.filter("borrower_code IS NOT NULL"), borrowers
            )
        )
        warehouse.insert_absent(
            LOAN_SCORES,
            scorecard.score(materialize_if_large(loans), spread_by="feed_id"),
        )

    return start_stream(warehouse, "loan_scoring", feed, score_batch, every)


def start_borrower_match(
    warehouse: Warehouse,
    loan_feed: DataFrame,
    borrower_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Match loans whose borrower is not in the warehouse to borrower messages, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark and emits unmatched loans only after it has passed.
    This job keeps past messages in tables instead, and lists a loan as unmatched until a matching message arrives.
    """

    def match_batch(batch_df: DataFrame, _: int) -> None:
        loan_messages = batch_df.filter("is_loan")
        loans = materialize(
            matching.get_unmatched_loans(
                loan_messages, _lookup_borrowers(warehouse, loan_messages)
            )
        )
        borrower_messages = matching.get_distinct_borrower_messages(
            batch_df.filter("NOT is_loan")
        )
        candidate_loans = filter_by_batch_keys(
            warehouse.read(LOAN_ARRIVALS), borrower_messages, "borrower_code"
        )
        earlier_loans = sized_join(candidate_loans, loans, "loan_feed_id", "left_anti")
        warehouse.insert_absent(LOAN_ARRIVALS, loans)
        warehouse.insert_absent(BORROWER_ARRIVALS, borrower_messages)

        candidate_borrowers = filter_by_batch_keys(
            warehouse.read(BORROWER_ARRIVALS), loans, "borrower_code"
        )
        new_loan_matches = matching.match_loans_to_borrowers(loans, candidate_borrowers)
        matches = materialize(
            new_loan_matches.unionByName(
                matching.match_loans_to_borrowers(earlier_loans, borrower_messages)
            )
        )
        warehouse.insert_absent(MATCHED_LOANS, matches)
        matched_ids = matches.select("loan_feed_id").distinct()
        unmatched = sized_join(loans, matched_ids, "loan_feed_id", "left_anti")
        warehouse.replace_keys(
            UNMATCHED_LOANS, matched_ids.union(loans.select("loan_feed_id")), unmatched
        )

    common_cols = ("feed_id", "borrower_code", "received_at")
    combined_feed = loan_feed.selectExpr(
        *common_cols, "loan_code", "true AS is_loan"
    ).unionByName(
        borrower_feed.selectExpr(*common_cols, "false AS is_loan"),
        allowMissingColumns=True,
    )
    return start_stream(warehouse, "borrower_match", combined_feed, match_batch, every)


def read_borrower_matches(warehouse: Warehouse) -> DataFrame:
    """Return the matches found by :func:`start_borrower_match`, along with the loans that are still unmatched."""
    return warehouse.read(MATCHED_LOANS).unionByName(
        warehouse.read(UNMATCHED_LOANS), allowMissingColumns=True
    )


def _lookup_borrowers(
    warehouse: Warehouse, batch_df: DataFrame, *columns: str
) -> DataFrame:
    return filter_by_batch_keys(
        warehouse.read(BORROWERS).select("borrower_code", *columns),
        batch_df,
        "borrower_code",
    )
