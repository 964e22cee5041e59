"""Predefined corpus queries. Each takes a session and an input folder, and applies one operator to a whole table.

They return digests in place of texts and token lists, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.byte_bpe import ByteBpe, round_trip_documents
from lossbook.llm.json_tokenizer import UncasedWordTokenizer
from lossbook.llm.licenses import scan_licenses
from lossbook.llm.line_frequency import remove_frequent_lines
from lossbook.llm.mixing import assign_cyclic_weights, mix_sources
from lossbook.llm.near_duplicates import find_near_duplicate_groups
from lossbook.llm.piece_cache import resolve_vocabulary_path
from lossbook.llm.quality_classifier import fit_quality_model
from lossbook.llm.sharding import describe_shards, write_shards
from lossbook.llm.substrings import remove_repeated_passages
from lossbook.llm.text_counts import text_counts
from lossbook.llm.token_store import read_token_store, write_token_store
from lossbook.llm.top_k import quantise, top_k_inner_product
from lossbook.llm.words import WHITESPACE_PATTERN
from lossbook.sources.scratch import scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out as the quality classifier's test set."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the held-out set."""
    return read_corpus_table(spark, folder, "labels").filter(~held_out())


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents to keep: those that are not short, repetitive, or depleted by per-source boilerplate removal."""
    counts = text_counts()
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    docs_with_counts = read_corpus_table(spark, folder).withColumns(
        {name: counts[name] for name in count_names}
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return remove_frequent_lines(docs_with_counts, host="source").select(
        "doc_id",
        *count_names,
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        *("depleted", "removed_lines", "n_removed_words"),
    )


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text with the multilingual byte-level vocabulary, and decode it again."""
    vocabulary = ByteBpe.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    return round_trip_documents(read_corpus_table(spark, folder), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, token count and checksum."""
    path = scratch_path(spark)
    tokenizer = UncasedWordTokenizer(resolve_vocabulary_path(WORD_VOCABULARY))
    write_token_store(read_corpus_table(spark, folder), path, tokenizer, end_id=1)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in each document and report where they match."""
    return scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id", "license", "dice", "license_matches"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, folder)
    scored = fit_quality_model(docs, read_training_labels(spark, folder)).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Reweight the sources while preserving the total size, sampling each document at most three times."""
    docs = read_corpus_table(spark, folder)
    mixed_docs = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_copies=3,
    )
    return mixed_docs.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as 24 contiguous shards of nearly equal byte size, then read back each document's metadata."""
    docs = read_corpus_table(spark, folder)
    path = scratch_path(spark)
    write_shards(docs, path, shards=24)
    return describe_shards(spark, path, docs.schema).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 others by inner product, after quantising in steps of 1/64."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return top_k_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on five-word shingles; mark each group's smallest id as kept."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder), min_similarity=0.85
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 50-word window that also occurs in an earlier document."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder).select("doc_id", "text"), window=50
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
