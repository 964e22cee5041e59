"""Mix sources to target weights by sampling each document an integer number of times.

A document's expected number of copies is its source's target divided by the source's size. Fractional parts are
rounded with the pivotal method (Deville and Tillé, 1998): probability is randomly transferred between two
undecided documents until one reaches 0 or 1, and the other is paired with the next. Each step preserves both
expectations and the pair's expected word count, so only a source's last undecided document causes rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.frames import join_results
from lossbook.llm.words import WORD_PATTERN
from lossbook.operators.joins import lookup
from lossbook.operators.merging import union_all
from lossbook.operators.ordering import with_running_totals
from lossbook.sources.scratch import materialize

# Approximate number of documents per node of the reduction tree, regardless of source size.
NODE_SIZE = 2048

_Entry = tuple[float, int]


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling the weights over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("place", F.lit(1))
    ranked = with_running_totals(sources, F.col("source").asc_nulls_last(), ["place"])
    cycle_index = ((F.col("running_place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, weight_cycle)))[cycle_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and the number of ``copies`` to every row.

    A budget of ``budget_share`` times the total word count is allocated by ``weights`` (``source``, ``weight``).
    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed. A source's sampled
    size is within half of one of its documents of the target. Results depend on the rows and the seed, not on
    partitioning or row order.

    Null is a valid source and a valid id. Sources without a positive weight get no copies. A null or empty text
    has size 0 and is sampled independently. Rows with the same id, source and text all count towards the size,
    but are sampled together as one document. Empty input returns an empty result.
    """
    if node_size < 2:
        raise ValueError("node_size must be at least 2")
    key_columns = {
        "doc_id": F.col("doc_id"),
        "version": F.xxhash64("text"),
        "source": F.col("source"),
    }
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            *(column.alias(name) for name, column in key_columns.items()),
            word_count.alias("size"),
        )
        .groupBy(*key_columns, "size")
        .agg(F.sum("size").alias("words"))
        .withColumn("origin", _source_join_key())
    )
    targets = materialize(
        _allocate_source_targets(doc_sizes, weights, budget_share, max_copies)
    )
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    leaves = lookup(doc_sizes, targets, "origin", "doc_id").select(
        *key_columns,
        *("size", "words", "source_size", "target"),
        F.floor(rate).alias("copies"),
        (rate - F.floor(rate)).alias("chance"),
        F.pmod(
            F.xxhash64("doc_id", "version", F.lit(seed)),
            F.ceil(F.col("documents") / node_size),
        ).alias("node"),
    )
    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    copies = F.col("copies") + (F.col("chance") >= 0.5).cast("int")
    sampled = _reduce_tree(leaves, max_source_docs, node_size, seed).withColumn(
        "copies", copies.cast("int")
    )
    return join_results(docs, sampled.drop("words", "chance", "node"), key_columns)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, with a zero-based index in ``copy``."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def pivotal_round_pair(
    first: _Entry, second: _Entry, draw: float
) -> tuple[float, float]:
    """Return new probabilities for two (probability, words), at least one 0 or 1. ``draw`` is uniform in [0, 1)."""
    gain = min((1 - first[0]) * first[1], second[0] * second[1])
    loss = min(first[0] * first[1], (1 - second[0]) * second[1])
    return (
        _transfer_probability(second, first)[::-1]
        if draw * (gain + loss) < loss
        else _transfer_probability(first, second)
    )


def _transfer_probability(donor: _Entry, recipient: _Entry) -> tuple[float, float]:
    """Return both probabilities after moving expected words until the donor reaches 0 or the recipient reaches 1."""
    words = donor[0] * donor[1] + recipient[0] * recipient[1]
    return (
        (0.0, words / recipient[1])
        if words <= recipient[1]
        else (min((words - recipient[1]) / donor[1], 1.0), 1.0)
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.struct("source")


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: a common level of words per unit of weight, capped at each source's ceiling.

    Sources are ordered by the level at which they saturate. Each yields a candidate level, assuming that only the
    preceding sources are saturated. Every candidate is either too low or exact, so the maximum is the true level.
    The sources are never collected to the driver.
    """
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("documents")
    )
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key().alias("origin"))
        .agg(F.max("weight").alias("weight"))
    )
    sources = totals.join(valid_weights, "origin", "left").withColumns(
        {
            "weight": F.coalesce(F.col("weight").cast("double"), F.lit(0.0)),
            "ceiling": F.col("source_size") * max_copies,
        }
    )
    saturation_order = F.struct(
        F.col("weight") == 0, F.try_divide("ceiling", "weight"), "origin"
    )
    cumulative = with_running_totals(
        sources, saturation_order, ["ceiling", "weight", "source_size"]
    )
    remaining = F.col("overall_source_size") * budget_share - F.expr(
        "running_ceiling - ceiling"
    )
    candidates = cumulative.filter("weight > 0").select(
        remaining / F.expr("overall_weight - running_weight + weight")
    )
    level = candidates.toDF("level").agg(F.max("level")).first()[0] or 0.0
    target = F.least("ceiling", level * F.col("weight"))
    return cumulative.select(
        "origin", "source_size", "documents", target.alias("target")
    )


def _reduce_tree(
    entries: DataFrame, max_source_docs: int, node_size: int, seed: int
) -> DataFrame:
    """Round within each node and pass its undecided document to the parent, until each source has a single node."""
    decided_by_level = []
    is_undecided = F.expr("chance > 0 AND chance < 1")
    while True:
        row_hash = F.xxhash64(
            "doc_id", "version", F.lit(seed), F.lit(len(decided_by_level))
        )
        draw = F.shiftrightunsigned(F.xxhash64(row_hash), 11) / float(1 << 53)
        randomised = entries.withColumns({"turn": row_hash, "coin": draw})
        rounded = randomised.groupBy("source", "node").applyInArrow(
            _round_node, entries.schema
        )
        if max_source_docs <= node_size ** (len(decided_by_level) + 1):
            return union_all([*decided_by_level, rounded])
        rounded = materialize(rounded)
        decided_by_level.append(rounded.filter(~is_undecided))
        entries = rounded.filter(is_undecided).withColumn(
            "node", F.expr(f"node div {node_size}")
        )


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("turn")
    probs, word_counts, draws = (
        node[name].to_numpy().tolist() for name in ("chance", "words", "coin")
    )
    pending = None
    for index, draw in enumerate(draws):
        if not 0 < probs[index] < 1:
            continue
        if not word_counts[index]:
            probs[index] = float(draw < probs[index])
        elif pending is None:
            pending = index
        else:
            pair = (pending, index)
            probs[pending], probs[index] = pivotal_round_pair(
                *((probs[i], word_counts[i]) for i in pair), draw
            )
            pending = next((i for i in pair if 0 < probs[i] < 1), None)
    rounded = node.set_column(
        node.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
    )
    return rounded.drop_columns(["turn", "coin"])
