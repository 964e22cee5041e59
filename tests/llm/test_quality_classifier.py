"""Tests for the quality classifier: kernel approximation, fitting, calibration and accuracy on held-out labels."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lossbook.llm import queries
from lossbook.llm.quality_classifier import (
    FourierFeatureMap,
    KernelSettings,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from lossbook.sources.inputs import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_frames_equal, collect_records


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    stddevs = np.array([0.5, 1.0, 2.0])
    features = FourierFeatureMap.draw(
        stddevs, KernelSettings(features=40_000, bandwidth=1.5)
    )(pa.array(points.tolist()))
    squared_distances = (((points[:, None] - points) / stddevs) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 1.5**2)), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators_weighted_by_count():
    scores, rates = fit_isotonic_curve(
        [(0.9, 2, 2), (0.1, 0, 2), (0.2, 3, 4), (0.5, 0, 2), (0.7, 3, 4)]
    )
    assert (scores, rates) == (
        pytest.approx([0.1, 0.3, 0.7, 0.9]),
        pytest.approx([0, 0.5, 0.75, 1]),
    )


def test_fit_solves_ridge_regression_and_learns_nonlinear_boundary(
    spark, large_data_plans
):
    lengths = [(5, 100, 2000)[n % 3] + n % 4 for n in range(90)]
    labels = np.array([int(50 < length < 500) for length in lengths])
    docs = create_documents(
        spark, [(n, generate_text(n, length)) for n, length in enumerate(lengths)]
    )
    model = fit_quality_model(
        docs.repartition(5), make_labels_df(spark, enumerate(labels[:75].tolist()))
    )

    features = model.fourier(
        docs.select(document_statistics()).toArrow().column(0).combine_chunks()
    )[:75]
    residuals = labels[:75] - model.base_rate - features @ model.weights
    assert features.T @ residuals == pytest.approx(
        KernelSettings.ridge * model.weights, abs=1e-9
    )
    assert [
        round(row["score"]) for row in collect_records(model.score(docs))[75:]
    ] == labels[75:].tolist()


def test_edge_case_rows(spark):
    # The symbol-heavy texts are deliberately corrupted to serve as negative examples.
    rows = [
        (100 + n, generate_text(n, 60).replace(" ", "$$$ " if n % 2 else " "))
        for n in range(40)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, rows[0][1], None),
        rows[0],
        (50, generate_text(0, 100_000)),
    ]
    labels = [(100 + n, 1 - n % 2) for n in range(40)] + [
        (None, 0),
        (100, 1),
        (102, None),
        (104, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, rows), "score", "label", "quality", "statistics"
    )
    scored = collect_records(
        fit_quality_model(docs, make_labels_df(spark, labels)).score(docs)
    )
    scores = [row["score"] for row in scored]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert [round(score) for score in scores[:40]] == [1, 0] * 20
    assert scores[40] == scores[41] and scores[0] == scores[-2] == scores[-3]
    assert_conflicting_columns_preserved(scored, "label", "quality", "statistics")


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(0, 1), (3, 1)], 1.0), ([(3, 0)], 0.0)]
)
def test_insufficient_labels_yield_constant_score(spark, marks, score):
    docs = create_documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs, make_labels_df(spark, marks))
    assert {row["score"] for row in collect_records(model.score(docs))} == {score}
    assert collect_records(model.score(docs.filter("false"))) == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium, tmp_path
):
    scored_df = queries.quality_classifier(spark, medium)
    labels_df = queries.read_corpus_table(spark, medium, "labels")
    rows = collect_records(scored_df.join(labels_df, "doc_id", "left"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["quality"] is not None
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.7)):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for row in held_out_rows
                    if row["quality"] == quality
                ]
            )
            >= min_recall
        )

    shutil.copy(f"{medium}/documents.parquet", tmp_path)
    flipped_quality = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_frames_equal(queries.quality_classifier(spark, str(tmp_path)), scored_df)
