"""Boilerplate removal: drop lines shared by many documents from the same host, such as menus and footers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.frames import join_results
from lossbook.llm.words import WHITESPACE_PATTERN
from lossbook.operators.joins import lookup
from lossbook.sources.scratch import materialize


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for detecting boilerplate lines per host and flagging documents with too little text remaining.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents. On small hosts it is also
    removed if it occurs in more than ``max_share`` of them and in at least ``min_documents``. A document with removed
    lines is flagged as depleted if it retains fewer than ``min_words`` words or under ``min_word_share`` of its words.
    """

    max_documents: int = 100
    max_share: float = 0.05
    min_documents: int = 5
    min_words: int = 10
    min_word_share: float = 0.3


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Remove each host's frequent lines from ``text``, preserving all rows.

    Adds ``removed_lines`` (zero-based line numbers), ``n_removed_words`` and ``depleted``, which flags documents
    to reject. Lines are split on line feeds and compared by 64-bit hash after normalising case, whitespace and
    numbers. Lines without words are never removed, so null and empty texts are unchanged.

    A line is counted once per document, and rows with the same id, host and text count as one document.
    Null hosts and ids are treated as ordinary values. Empty input returns an empty result.
    """
    doc_keys = {"doc_id": F.col("doc_id"), "version": F.xxhash64(host, "text")}
    hashed_docs = materialize(
        docs.select(
            *(expr.alias(name) for name, expr in doc_keys.items()),
            F.xxhash64(host).alias("host"),
            F.transform(F.split("text", "\n"), _normalise_line).alias("lines"),
        )
        .withColumn("lines", F.transform("lines", _line_hash_and_word_count))
        .dropDuplicates(list(doc_keys))
    )
    n_words = F.aggregate(
        "lines.words", F.lit(0).cast("long"), lambda acc, word_count: acc + word_count
    )
    lines = (
        hashed_docs.withColumn("n_words", n_words)
        .select(*doc_keys, "n_words", F.posexplode("lines").alias("number", "entry"))
        .select(*doc_keys, "n_words", "number", "entry.*")
        .filter("words > 0")
    )
    frequent_lines = materialize(_find_frequent_lines(hashed_docs, limits))
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    removal_stats = (
        lookup(lines, frequent_lines, "line", "doc_id", "left_semi")
        .groupBy(*doc_keys, "n_words")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
        .withColumn(
            "depleted",
            (n_remaining < limits.min_words)
            | (n_remaining < limits.min_word_share * F.col("n_words")),
        )
        .drop("n_words")
    )
    return join_results(docs, removal_stats, doc_keys).withColumns(
        {
            "text": F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
                _drop_removed_lines()
            ),
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
            "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
            "depleted": F.coalesce("depleted", F.lit(False)),
        }
    )


def _normalise_line(line: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITESPACE_PATTERN, " "
        )
    )


def _line_hash_and_word_count(line: Column) -> Column:
    """Return a struct of the (host, line) hash and word count. Expects a normalised, single-spaced line."""
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return F.struct(
        F.xxhash64("host", line).alias("line"),
        F.when(line == "", 0).otherwise(n_spaces + 1).alias("words"),
    )


def _find_frequent_lines(
    hashed_docs: DataFrame, limits: LineFrequencyThresholds
) -> DataFrame:
    """Return frequent line hashes. Both counts aggregate map-side, so large hosts and common lines cause no skew."""
    line_counts = (
        hashed_docs.select(
            "host", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(
            (F.col("documents") >= limits.min_documents)
            | (F.col("documents") > limits.max_documents)
        )
    )
    host_counts = hashed_docs.groupBy("host").agg(F.count("*").alias("host_documents"))
    threshold = F.least(
        F.lit(limits.max_documents), limits.max_share * F.col("host_documents")
    )
    return (
        lookup(line_counts, host_counts, "host", "line", keys_like=hashed_docs)
        .filter(F.col("documents") > threshold)
        .select("line")
    )


def _drop_removed_lines() -> Column:
    """Rebuild ``text`` without the lines listed in ``removed_lines``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the lines in a single-element array so the text is split once rather than once per line.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
