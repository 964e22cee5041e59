"""Build a tokenised training mix from raw documents, using five stages from :mod:`lossbook.llm`.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the last preserve
the input columns. Handling of nulls, empty text and duplicate rows is documented on each stage's operator.
Every stage returns an empty result for empty input. To run the full pipeline::

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.byte_bpe import ByteBpe, round_trip_documents
from lossbook.llm.frames import utf8_bytes
from lossbook.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from lossbook.llm.near_duplicates import drop_near_duplicates
from lossbook.llm.piece_cache import resolve_vocabulary_path
from lossbook.llm.quality_classifier import fit_quality_model
from lossbook.llm.queries import (
    BYTE_VOCABULARY,
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    read_corpus_table,
    read_training_labels,
)
from lossbook.llm.substrings import remove_repeated_passages
from lossbook.session import build_session
from lossbook.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return (
        model.score(_pack_row(docs, "text"))
        .filter(F.col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the smallest id per group."""
    return drop_near_duplicates(docs, min_similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, update ``n_chars``, and drop fully removed documents."""
    deduped_df = remove_repeated_passages(
        _pack_row(docs, "doc_id", "text").withColumn(
            "row", _replace_row_text(F.lit(""))
        )
    )
    row = _replace_row_text(F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights. Each appears up to three times, with its original id."""
    mixed_df = mix_sources(
        _pack_row(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    return explode_copies(mixed_df).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and a round-trip flag."""
    tokenizer = ByteBpe.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    return round_trip_documents(docs, tokenizer).select(
        *("doc_id", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == utf8_bytes()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the full row into a ``row`` struct to avoid column name collisions."""
    return docs.select(*required_cols, F.struct("*").alias("row"))


def _replace_row_text(text: Column) -> Column:
    return F.col("row").withField("text", text)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.input).write.parquet(options.output)
