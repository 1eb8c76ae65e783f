"""Exact top-k inner product search, using branch and bound over blocks of dimensions.

Candidates are stored in dimension-major order. After each block, the contribution of the remaining
dimensions is bounded by the product of the two remaining norms. Candidates that can no longer reach
the k-th best score are pruned, and later blocks are read only for the active candidates.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LONG = np.iinfo(np.int64)

# Doubles represent integers exactly up to this value.
_MAX_EXACT_DOUBLE_INT = 2.0**53

# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
_TOLERANCE = 1e-9

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or not finite."""
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_same_id: bool = False,
    block_dimensions: int = 16,
    tile_queries: int = 8192,
    tile_candidates: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Both are hash-partitioned
    into tiles of roughly the given sizes, so neither has to fit in a broadcast or a single task.

    Ties go to the smaller id. Rows with a null id, vector or component are skipped, and duplicate
    ids keep their minimum vector. Shorter vectors are zero-padded. Scores that overflow 64 bits are
    clamped to the int64 range for both ranking and output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_query_tiles = max(math.ceil(queries.count() / tile_queries), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_tiles = max(
        math.ceil(candidates.count() / tile_candidates),
        math.ceil(parallelism / num_query_tiles),
    )
    tile_keys = ["query_tile", "candidate_tile"]
    replicated_queries = _replicate_across_tiles(
        queries, "query_tile", num_query_tiles, "candidate_tile", num_candidate_tiles
    )
    replicated_candidates = _replicate_across_tiles(
        candidates, "candidate_tile", num_candidate_tiles, "query_tile", num_query_tiles
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, candidate_table, k, exclude_same_id, block_dimensions
        )

    hits = replicated_queries.groupBy(*tile_keys).cogroup(
        replicated_candidates.groupBy(*tile_keys)
    )
    hits = hits.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class VerticalVectors:
    """Vectors stored as blocks of dimensions, with each vector's remaining norm precomputed for every block."""

    def __init__(self, vectors: np.ndarray, block_dimensions: int):
        self._cuts = range(block_dimensions, vectors.shape[1], block_dimensions)
        self._blocks = np.split(np.ascontiguousarray(vectors.T), self._cuts)
        self._remaining = _remaining_norms(self._blocks)
        self._longest = self._remaining[0].max()

    def contenders(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the unpruned vectors, which always include the top ``k`` and any ties."""
        query_blocks = np.split(query, self._cuts)
        query_norms = _remaining_norms(query_blocks)
        tolerance = _TOLERANCE * query_norms[0] * self._longest
        active, partial_scores = (
            np.arange(self._blocks[0].shape[1]),
            query_blocks[0] @ self._blocks[0],
        )
        threshold = -math.inf
        for block_index in range(1, len(query_blocks)):
            if len(active) > k:
                top_indices = np.argpartition(partial_scores, -k)[-k:]
                remaining_scores = sum(
                    query_blocks[i] @ self._blocks[i][:, active[top_indices]]
                    for i in range(block_index, len(query_blocks))
                )
                threshold = max(
                    threshold, (partial_scores[top_indices] + remaining_scores).min()
                )
                upper_bounds = (
                    partial_scores
                    + query_norms[block_index]
                    * self._remaining[block_index].take(active)
                    + tolerance
                )
                unpruned = np.flatnonzero(
                    np.maximum(upper_bounds, _LONG.min) >= min(threshold, _LONG.max)
                )
                active, partial_scores = active[unpruned], partial_scores[unpruned]
            partial_scores = partial_scores + query_blocks[
                block_index
            ] @ self._survivors(block_index, active)
        return active, partial_scores

    def _survivors(self, block_index: int, active: np.ndarray) -> np.ndarray:
        columns = self._blocks[block_index]
        return (
            columns if len(active) == columns.shape[1] else columns.take(active, axis=1)
        )


def _remaining_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """For each block, compute the L2 norm over that block and all later blocks."""
    squared_norms = np.array(
        [np.square(block.astype(float)).sum(axis=0) for block in blocks]
    )
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _replicate_across_tiles(
    vectors: DataFrame,
    tile_col: str,
    num_tiles: int,
    other_tile_col: str,
    num_other_tiles: int,
) -> DataFrame:
    """Hash each valid vector to one tile on its own side and replicate it for every tile on the other side."""
    vector = F.col("vector").cast("array<bigint>")
    valid = vectors.where(
        F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )
    return deduplicated.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_tiles)).cast("int").alias(tile_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_tiles - 1))).alias(
            other_tile_col
        ),
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    exclude_same_id: bool,
    block_dimensions: int,
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _HITS_SCHEMA.empty_table()
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ),
    )
    query_matrix = _to_matrix(queries, num_dims)
    candidate_matrix = _to_matrix(candidates, num_dims)
    score_bound = (
        math.prod(
            max(int(matrix.max()), -int(matrix.min()))
            for matrix in (query_matrix, candidate_matrix)
        )
        * num_dims
    )
    dtype = float if score_bound < _MAX_EXACT_DOUBLE_INT else object
    store = VerticalVectors(candidate_matrix.astype(dtype), block_dimensions)
    candidate_ids = candidates["vec_id"].to_numpy()
    hits = []
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), query_matrix.astype(dtype), strict=True
    ):
        indices, scores = store.contenders(query, k + exclude_same_id)
        hit_ids = candidate_ids[indices]
        scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        order = np.lexsort((hit_ids, ~scores))
        order = (order[hit_ids[order] != query_id] if exclude_same_id else order)[:k]
        hits.append([np.full(len(order), query_id), hit_ids[order], scores[order]])
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    matrix = np.zeros((table.num_rows, num_dims), np.int64)
    has_value = (
        np.arange(num_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
