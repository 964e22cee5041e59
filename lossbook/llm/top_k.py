"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of length l, with means m and standard deviations s. Their squared distance is at
least the sum of l * ((m - m')^2 + (s - s')^2) over the segments (Hwang et al., 2012). The statistics preserve the
norm, so this lower bound on the distance gives an upper bound on the inner product: the sum of l * (m m' + s s').
A pair is pruned at the first resolution where its upper bound is below the query's current k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# Segments per vector at each resolution, coarse to fine.
RESOLUTIONS = (4, 16, 32)

# Approximate number of components and statistics per block. A task loads one query block and one candidate block.
# Each side is shuffled once per block of the other, so blocks are as large as task memory comfortably allows.
BLOCK_VALUES = 1 << 23

# With more tiles than this, each task processes several tiles sequentially.
_MAX_TASKS = 200_000

_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 512
_PAIRS_AT_ONCE = 2048


def quantise(vector: Column | str, scale: int) -> Column:
    """Convert each component x to the integer floor(scale * x), or null if x is null, non-finite or would overflow."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    resolutions: Sequence[int] = RESOLUTIONS,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Each pair of a query
    block and a candidate block (a tile) is searched in one task and emits at most ``k`` rows per query. By default,
    ``block_rows`` is derived from the length of the longest vector.

    Candidates with the query's own id are excluded, and ties go to the smaller ``vec_id``. Shorter vectors are
    zero-padded and rows are deduplicated. Rows are dropped if the id, the vector or a component is null, or if the
    squared norm exceeds 2^62, as scores could then overflow. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts, widths = zip(
        *(
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, candidates)
        )
    )
    block_rows = block_rows or rows_per_block(
        max(width or 0 for width in widths), resolutions
    )
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks, candidate_blocks = plan_tile_grid(*counts, block_rows, cores)
    tiled_queries = _replicate_to_tiles(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    tiled_candidates = _replicate_to_tiles(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Tiles are compute-heavy for their size, so distribute them evenly instead of hashing or coalescing them.
        keyed_df = df.withColumn(
            "tile", F.col("query_block") * candidate_blocks + F.col("candidate_block")
        )
        return keyed_df.repartitionById(
            min(query_blocks * candidate_blocks, _MAX_TASKS), "tile"
        ).groupBy("tile")

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max(table["width"].to_numpy().max(initial=1) for table in (left, right))
        matches = search_top_k(
            *(
                SegmentedVectors.from_table(table, width, resolutions)
                for table in (left, right)
            ),
            k,
        )
        return pa.table(list(matches.T), ["query_id", "vec_id", "score"])

    tiles = group_by_tile(tiled_queries).cogroup(group_by_tile(tiled_candidates))
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def rows_per_block(width: int, resolutions: Sequence[int] = RESOLUTIONS) -> int:
    """Return how many vectors of this width fit in a block, including their statistics."""
    return max(BLOCK_VALUES // (max(width, 1) + 2 * sum(resolutions)), 1)


def plan_tile_grid(
    n_queries: int, n_candidates: int, block_rows: int, cores: int
) -> tuple[int, int]:
    """Return the query and candidate block counts needed to limit block size and give each core a tile.

    The side with larger blocks is split first, because square tiles shuffle the fewest rows per pair.
    """
    query_blocks, candidate_blocks = (
        max(math.ceil(n_rows / block_rows), 1) for n_rows in (n_queries, n_candidates)
    )
    while query_blocks * candidate_blocks < cores:
        if n_queries * candidate_blocks > n_candidates * query_blocks:
            query_blocks += 1
        else:
            candidate_blocks += 1
    return query_blocks, candidate_blocks


class SegmentedVectors:
    """Integer vectors with per-resolution segment means and standard deviations, scaled by sqrt(segment length)."""

    def __init__(
        self, ids: np.ndarray, values: np.ndarray, resolutions: Sequence[int]
    ) -> None:
        self.ids, self.values = ids, values
        self.norms = np.linalg.norm(values, axis=1)
        self.statistics = []
        for n_segments in resolutions:
            length = math.ceil(values.shape[1] / n_segments)
            segments = np.pad(
                values, ((0, 0), (0, -values.shape[1] % n_segments))
            ).reshape(len(ids), n_segments, length)
            self.statistics.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )

    @classmethod
    def from_table(
        cls, table: pa.Table, width: int, resolutions: Sequence[int]
    ) -> SegmentedVectors:
        values = np.zeros((len(table), width), np.int64)
        values[np.arange(width) < table["width"].to_numpy()[:, None]] = (
            table["vector"].combine_chunks().flatten()
        )
        return cls(table["vec_id"].to_numpy(), values, resolutions)


def search_top_k(
    queries: SegmentedVectors, candidates: SegmentedVectors, k: int
) -> np.ndarray:
    """Return each query's top ``k`` candidates as rows of (query id, candidate id, score)."""
    results = [np.empty((0, 3), np.int64)]
    # Scores are bounded by the product of the norms, so the narrowest integer type that fits it is exact and fastest.
    score_dtype = np.min_scalar_type(
        -2 - int(queries.norms.max(initial=1) * candidates.norms.max(initial=1))
    )
    query_values, candidate_values = (
        vectors.values.astype(score_dtype, copy=False)
        for vectors in (queries, candidates)
    )
    for query_batch in _chunk_indices(len(queries.ids), _QUERIES_AT_ONCE):
        top_k = results[0]
        thresholds = np.full(len(queries.ids), -np.inf)
        for candidate_batch in _chunk_indices(len(candidates.ids), _CANDIDATES_AT_ONCE):
            query_idx, candidate_idx = prune_candidate_pairs(
                queries,
                query_batch,
                candidates,
                candidate_batch,
                thresholds[query_batch],
            )
            scores = _compute_exact_scores(
                query_values, query_idx, candidate_values, candidate_idx
            )
            qualifies = scores >= thresholds[query_idx]
            top_k = np.vstack(
                [
                    top_k,
                    np.column_stack(
                        [
                            query_idx[qualifies],
                            candidates.ids[candidate_idx[qualifies]],
                            scores[qualifies],
                        ]
                    ),
                ]
            )
            top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
            rank = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
            thresholds[top_k[rank == k - 1, 0]] = top_k[rank == k - 1, 2]
            top_k = top_k[rank < k]
        results.append(np.column_stack([queries.ids[top_k[:, 0]], top_k[:, 1:]]))
    return np.vstack(results)


def prune_candidate_pairs(
    queries: SegmentedVectors,
    query_batch: np.ndarray,
    candidates: SegmentedVectors,
    candidate_batch: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs whose upper bound meets the query's score threshold at every resolution."""
    # The tolerance is much larger than a bound's rounding error, so ties are never pruned.
    relaxed_thresholds = (
        thresholds
        - 1e-9 * queries.norms[query_batch] * candidates.norms[candidate_batch].max()
    )[:, None]
    pair_mask = queries.ids[query_batch, None] != candidates.ids[candidate_batch]
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        pair_mask &= (
            query_stats[query_batch] @ candidate_stats[candidate_batch].T
            >= relaxed_thresholds
        )
        candidate_mask = pair_mask.any(axis=0)
        if not candidate_mask.all():
            pair_mask = pair_mask[:, candidate_mask]
            candidate_batch = candidate_batch[candidate_mask]
    query_idx, candidate_idx = np.nonzero(pair_mask)
    return query_batch[query_idx], candidate_batch[candidate_idx]


def _compute_exact_scores(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(left_rows), np.int64)
    for start in range(0, len(scores), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        scores[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return scores


def _chunk_indices(count: int, chunk_size: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    ]


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each distinct valid row to a block and replicate it for every block of the other side."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(F.col("vec_id").isNotNull() & (squared_norm <= 2.0**62))
    return (
        valid_df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .distinct()
        .withColumns(
            {
                "width": F.size("vector"),
                block_col: F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"),
            }
        )
        .withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
    )
