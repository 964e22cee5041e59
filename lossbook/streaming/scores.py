"""Streaming jobs that upsert predictions from external scores and monitor the models for drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lossbook.operators.joins import filter_by_batch_keys
from lossbook.operators.scores import (
    merged_predictions,
    score_windows,
    valid_scores,
    winning_scores,
)
from lossbook.sources.schemas import BIGINT, DATE, DOUBLE, PREDICTIONS, TEXT, Table
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.runner import (
    start_upsert_stream,
    start_stream,
    deduplicate_stream,
)

SCORE_WINDOWS = Table(
    "score_windows",
    dict(
        window_start=DATE,
        model_type=TEXT,
        score_count=BIGINT,
        avg_pd_12m=DOUBLE,
        high_pd_count=BIGINT,
    ),
    key=("window_start", "model_type"),
)


def start_prediction_upsert(
    warehouse: Warehouse,
    feed: DataFrame,
    run_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each borrower's latest score. It is kept in stream state, so a late, older score cannot overwrite it.

    Predictions for new borrower codes are dated ``run_date``, which defaults to the day their batch runs.
    """

    def upsert_batch(latest_scores: DataFrame, _: int) -> None:
        existing = filter_by_batch_keys(
            warehouse.read(PREDICTIONS), latest_scores, "borrower_code"
        )
        max_id = warehouse.highest_id(PREDICTIONS)
        warehouse.upsert(
            PREDICTIONS,
            merged_predictions(
                existing, latest_scores, run_date or date.today(), max_id
            ),
            max_id,
        )

    return start_stream(
        warehouse, "prediction_upsert", winning_scores(feed), upsert_batch, every
    )


def start_score_monitor(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each model's score count, mean PD and high-PD count over sliding seven-day windows."""
    scores = valid_scores(feed).select("feed_id", "model_type", "pd_12m", "scored_at")
    return start_upsert_stream(
        warehouse,
        SCORE_WINDOWS,
        score_windows(deduplicate_stream(scores, "feed_id")),
        every,
    )
