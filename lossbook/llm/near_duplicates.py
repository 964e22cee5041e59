"""Near-duplicate detection: MinHash buckets generate candidate pairs, which are verified on the full shingle sets.

Comparing all members of a bucket would be quadratic for a large group of duplicates. Only edges that can still
merge two components matter, so the search runs in three steps, none of which misses such an edge:

1. Documents with identical shingle sets are linked directly, and only the smallest id is bucketed.
2. Each member of a bucket is compared with the bucket's most central member, its pivot.
3. If a bucket still spans several components, members outside the largest are compared with the rest, unless an
   exact bound shows that they cannot reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lossbook.llm.components import connected_components
from lossbook.llm.frames import batch_by_bytes, to_list_array, utf8_bytes
from lossbook.llm.minhash import CirculantMinHash, MinHashSettings, compute_shingle_sets
from lossbook.llm.words import HASH_BATCH_BYTES
from lossbook.operators.joins import SALT_COLUMN, HotKeys, lookup
from lossbook.sources.scratch import materialize
from lossbook.sources.sizes import should_broadcast_keys

MIN_SIMILARITY = 0.8

# Buckets with more members than the threshold are pruned before step 3, which then compares members in tiles.
LARGE_BUCKET_THRESHOLD = 32
MEMBERS_PER_TILE = 512

_PARITY_WORDS = 16
_MEMBERS_PER_SALT_BUCKET = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each id.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_similarity``. A null
    or empty text has no shingles and no edges. Rows that share an id form one document, with the edges of all its
    texts and the size of the largest. Rows with a null id are dropped. Empty input returns an empty result.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("text")
    )
    signatures = materialize(_compute_signatures(texts, settings))
    members = _get_bucket_members(signatures)
    # Candidates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    candidate_ids = members.select("doc_id").distinct().hint("shuffle_hash")
    sets = materialize(
        _compute_shingles_and_bitmaps(
            texts.join(candidate_ids, "doc_id", "left_semi"), settings
        )
    )

    non_pivots = members.filter("doc_id != pivot")
    pivot_edges = _verify_candidate_pairs(
        non_pivots.selectExpr("doc_id AS a", "pivot AS b"), sets, threshold
    )
    components = connected_components(
        pivot_edges.union(_link_identical_sets(signatures))
    )
    extra_edges = materialize(
        _verify_candidate_pairs(
            _find_remaining_candidate_pairs(non_pivots, components, sets, threshold),
            sets,
            threshold,
        )
    )
    if not extra_edges.isEmpty():
        components = connected_components(components.union(extra_edges))

    shingle_counts = signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return _with_component_id(shingle_counts, components).withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all columns.

    If several rows share that id, keep the one whose text sorts first (nulls last); the other columns break ties.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, min_similarity, settings)
        .filter("kept")
        .select("doc_id")
    )
    canonical_docs = docs.join(canonical_ids, "doc_id", "left_semi").select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("text"), F.col("rest").cast("string")
    )
    deduplicated = canonical_docs.withColumn(
        "place", F.row_number().over(window)
    ).filter("place = 1")
    return deduplicated.select(
        *(
            (F.col("text") if name.lower() == "text" else F.col("rest")[name]).alias(
                name
            )
            for name in docs.columns
        )
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = None
        for doc_ids, sets in _iter_shingle_batches(batches, settings):
            minhash = minhash or CirculantMinHash(settings)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": list(map(len, sets)),
                    "set_key": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "buckets": to_list_array(
                        list(map(minhash.buckets, sets)), np.int64
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, set_key binary, buckets array<long>",
    )


def _compute_shingles_and_bitmaps(
    texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute shingle sets and parity bitmaps, whose Hamming distance is at most the sets' symmetric difference."""
    num_bits = 64 * _PARITY_WORDS

    def build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits) % 2
        ).view(np.int64)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_batches(batches, settings):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": list(map(len, sets)),
                    "shingles": to_list_array(sets, np.int64),
                    "parity": to_list_array(
                        list(map(build_parity_bitmap, sets)), np.int64
                    ),
                }
            )

    return texts.distinct().mapInArrow(
        shingle_batches,
        "doc_id long, n_shingles long, shingles array<long>, parity array<long>",
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        offset = 0
        for texts in batch_by_bytes(batch["text"], HASH_BATCH_BYTES):
            yield batch["doc_id"].slice(offset, len(texts)), compute_shingle_sets(
                texts, settings.shingle_words
            )
            offset += len(texts)


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return edges from each document to the smallest id with the same shingle set, matched by 128-bit digest."""
    set_keys = signatures.filter("n_shingles > 0").select("doc_id", "set_key")
    duplicates = (
        set_keys.groupBy("set_key")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup(set_keys, duplicates, "set_key", "doc_id").select("doc_id", "first")


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, its size (``members``), ``pivot`` and ``doc_id`` for buckets with several distinct sets.

    The pivot is the member with the largest total bucket size. Among variants of one text, it is the most central.
    Hot buckets are salted across tasks instead of counted, and get a nominal size proportional to their salt count.
    """
    distinct_sets = signatures.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    hot_keys = HotKeys.find(
        signatures.select(F.explode("buckets").alias("bucket")), "bucket"
    )
    num_salts = F.expr(hot_keys.parts_sql()).cast("long")
    member_count = F.count("*").over(Window.partitionBy("bucket", SALT_COLUMN))
    members = (
        distinct_sets.select("doc_id", F.explode("buckets").alias("bucket"))
        .selectExpr("*", hot_keys.one_salt_sql("doc_id"))
        .withColumn(
            "members",
            F.when(num_salts > 1, num_salts * _MEMBERS_PER_SALT_BUCKET).otherwise(
                member_count
            ),
        )
        .filter("members > 1")
        .drop(SALT_COLUMN)
    )
    members = materialize(
        members.withColumn(
            "company", F.sum("members").over(Window.partitionBy("doc_id"))
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.expr("min(struct(-company, doc_id)).doc_id AS pivot")
    )
    return materialize(lookup(members.drop("company"), pivots, "bucket", "doc_id"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs ``a``, ``b`` whose exact Jaccard similarity is at least ``threshold``."""

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = []
        for set_a, set_b in zip(left, right):
            overlap = len(
                np.intersect1d(set_a.values, set_b.values, assume_unique=True)
            )
            matches.append(
                overlap * threshold.denominator
                >= (len(set_a) + len(set_b) - overlap) * threshold.numerator
            )
        return pa.array(matches, pa.bool_())

    joined = pairs = materialize(pairs.distinct())
    for side, other_side in (("b", "a"), ("a", "b")):
        side_sets = _prefilter_shingle_sets(sets, pairs.select(side)).selectExpr(
            f"doc_id AS {side}", f"shingles AS set_{side}"
        )
        hot_keys = HotKeys.find(pairs, side)
        joined, side_sets = hot_keys.salted(joined, side_sets, spread_by=other_side)
        # Use a sort-merge join: even a few rows with full shingle sets are too large for a broadcast or hash table.
        joined = joined.join(side_sets.hint("merge"), hot_keys.join_columns).drop(
            SALT_COLUMN
        )
    return joined.filter(is_similar("set_a", "set_b")).select("a", "b")


def _prefilter_shingle_sets(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``sets`` to ``ids`` ahead of a shuffle if the ids can be broadcast; otherwise return all sets."""
    return (
        sets.join(F.broadcast(ids.toDF("doc_id")), "doc_id", "left_semi")
        if should_broadcast_keys(ids)
        else sets
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_remaining_candidate_pairs(
    non_pivots: DataFrame, components: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that share a bucket but not a component, and that pass the size and bitmap filters.

    Every such pair has a member outside the bucket's largest component, so that component is never self-joined.
    """
    candidates = materialize(
        _find_candidate_members(non_pivots, components, sets, threshold).join(
            sets.drop("shingles"), "doc_id"
        )
    )
    tiles = (
        candidates.groupBy("bucket", "component_id")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "component_id"))["component_id"].alias("largest"),
            F.ceil((F.sum("n") - F.max("n")) / MEMBERS_PER_TILE).alias("rows"),
            F.ceil(F.sum("n") / MEMBERS_PER_TILE).alias("columns"),
        )
    )
    tiled = lookup(candidates, tiles.filter("rows > 0"), "bucket", "doc_id")
    tiled = tiled.withColumn("outsider", F.expr("component_id != largest"))
    outside_largest = _replicate_to_tiles(
        tiled.filter("outsider"), "rows", "columns", "a"
    )
    pairs = outside_largest.join(
        _replicate_to_tiles(tiled, "columns", "rows", "b"),
        ["bucket", "rows", "columns"],
    )
    is_cross_component = F.expr(
        "a.component_id != b.component_id AND (NOT b.outsider OR a.doc_id < b.doc_id)"
    )
    return pairs.filter(is_cross_component & _may_be_similar(threshold)).selectExpr(
        "a.doc_id AS a", "b.doc_id AS b"
    )


def _find_candidate_members(
    non_pivots: DataFrame, components: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return members that may still gain an edge, from buckets with members outside the pivot's component."""
    labelled = materialize(
        lookup(
            _with_component_id(non_pivots, components),
            components.toDF("pivot", "home"),
            "pivot",
            "doc_id",
            "left",
            non_pivots,
        )
        .filter("members > 2")
        .selectExpr(
            "bucket",
            "members",
            "doc_id",
            "component_id",
            "component_id != coalesce(home, pivot) AS stray",
        )
    )
    unresolved_buckets = labelled.filter("stray").select("bucket").distinct()
    candidates = lookup(
        labelled, unresolved_buckets, "bucket", "doc_id", "left_semi"
    ).drop("stray")
    in_large_bucket = F.col("members") > LARGE_BUCKET_THRESHOLD
    return candidates.filter(~in_large_bucket).unionByName(
        _prune_members(candidates.filter(in_large_bucket), sets, threshold)
    )


def _prune_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members that cannot match a member of another component, using an exact bound computed in linear time.

    The intersection of two such members contains only cross-component shingles. Their union contains all shingles
    of one plus the other's private shingles, which occur in no other component. This empties buckets caused by a
    widely quoted passage, and separates two large duplicate groups whose similarity is just below the threshold.
    """
    candidates = materialize(
        members.join(_compute_overlap_bounds(members, sets, threshold), "doc_id")
    )
    min_private = candidates.groupBy("bucket").agg(
        F.min("private").alias("fewest_private")
    )
    return (
        lookup(candidates, min_private, "bucket", "doc_id")
        .filter("fewest_private <= room")
        .select(members.columns)
    )


def _compute_overlap_bounds(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each id's ``private`` shingle count and the most a match may have (``room``). Omit low-overlap ids."""
    member_ids = members.select("doc_id", "component_id").distinct()
    documents = materialize(
        _prefilter_shingle_sets(sets, member_ids.select("doc_id"))
        .drop("parity")
        .join(member_ids, "doc_id")
    )
    exploded = documents.select(
        "doc_id", "component_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(F.expr("min(component_id) < max(component_id) AS crosses"))
        .filter("crosses")
    )
    return (
        lookup(exploded, shared_shingles, "shingle", "doc_id", "left_semi")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("crossing"))
        .groupBy("doc_id")
        .agg(
            F.expr("min(greatest(n_shingles - crossing, 0)) AS private"),
            F.expr(
                f"max(crossing * {threshold.denominator} div {threshold.numerator} - n_shingles) AS room"
            ),
        )
        .filter("room >= 0")
    )


def _replicate_to_tiles(
    members: DataFrame, hash_axis: str, replicated_axis: str, side: str
) -> DataFrame:
    """Hash each member to one tile along ``hash_axis`` and replicate it to every tile along ``replicated_axis``."""
    return members.selectExpr(
        "bucket",
        f"pmod(xxhash64(doc_id), {hash_axis}) AS {hash_axis}",
        f"explode(sequence(0L, {replicated_axis} - 1)) AS {replicated_axis}",
        f"struct(doc_id, component_id, outsider, n_shingles, parity) AS {side}",
    )


def _may_be_similar(threshold: Fraction) -> Column:
    """Build the size and bitmap filter: sets of similarity s differ in at most (1 - s) / (1 + s) of their total size."""
    hamming_sql = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    min_difference = F.expr(
        f"greatest(abs(a.n_shingles - b.n_shingles), {hamming_sql})"
    )
    max_ratio = (1 - threshold) / (1 + threshold)
    return (
        min_difference * max_ratio.denominator
        <= F.expr("a.n_shingles + b.n_shingles") * max_ratio.numerator
    )
