"""Exact top-k maximum inner product search (MIPS).

Queries and vectors are hash-partitioned into blocks, and each pair of blocks (a tile) is searched
in one task. Vectors are scanned in descending norm order, and most are pruned by two Cauchy-Schwarz
bounds: the product of the norms, and a partial inner product over the leading singular vectors plus
the product of the residual norms (Li, Chan, Yiu and Mamoulis, "FEXIPRO", 2017). Only the remaining
candidates are scored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.frames import explode_range, shuffle_partitions
from isotherm.operators.skew import spread

# Largest squared norm for which inner products cannot overflow int64.
_MAX_SQUARED_LENGTH = 2.0**63 * (1 - 1e-9)

# Fraction of a block's spectral energy covered by the partial inner product.
_HEAD_ENERGY = 0.85

# Tolerance on the bounds, relative to the product of the norms; well above any rounding error.
_MARGIN = 1e-9

_VECTOR_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 256
_SCORING_BATCH_ELEMENTS = 1 << 20
_NO_SCORE = np.iinfo(np.int64).min + 1
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is non-finite or overflows int64."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < 2.0**63, F.floor(value))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_elements: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column; other columns are ignored.
    Vectors with the same id as the query are excluded, and ties are broken by the smaller id. Each
    block holds about ``block_elements`` vector components.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm
    overflows int64. Shorter vectors are zero-padded. Duplicate vector rows are separate candidates;
    duplicate queries are deduplicated, and different queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = _filter_valid_vectors(queries).distinct()
    vectors = _filter_valid_vectors(vectors)
    grid_size = math.isqrt(shuffle_partitions(vectors))
    query_blocks = _block_count(
        queries, block_elements, at_least=max(grid_size // 3, 1)
    )
    vector_blocks = _block_count(vectors, block_elements, at_least=3 * grid_size)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(
            block_col, F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))
        )
        df = df.withColumn(replica_col, explode_range(num_replicas))
        return spread(df, "query_block", "vector_block").groupBy(
            "query_block", "vector_block"
        )

    # Cap identical rows at k: no more can be returned, and they would all hash to the same block.
    vectors = vectors.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).alias("rows")
    )
    matches = (
        group_by_tile(
            queries, "query_block", query_blocks, "vector_block", vector_blocks
        )
        .cogroup(
            group_by_tile(
                vectors, "vector_block", vector_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(lambda left, right: _search_tile(left, right, k), _MATCHES_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + F.pow(x, 2)
    )
    return df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<bigint>").alias("vector"),
    ).filter(F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH))


def _block_count(df: DataFrame, block_elements: int, at_least: int) -> int:
    padded_elements = (
        df.agg(F.count("*") * (F.max(F.size("vector")) + 1)).first()[0] or 0
    )
    return max(math.ceil(padded_elements / block_elements), at_least)


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if queries.num_rows and vectors.num_rows:
        vectors = vectors.take(
            np.arange(vectors.num_rows).repeat(vectors["rows"].to_numpy())
        )
        dim = max(
            1,
            *(
                arrays.list_lengths(table["vector"]).max()
                for table in (queries, vectors)
            )
        )
        block = SortedBlock(vectors["vec_id"].to_numpy(), _to_matrix(vectors, dim))
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            matches.append(
                block.search(batch["vec_id"].to_numpy(), _to_matrix(batch, dim), k)
            )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((table.num_rows, dim), np.int64)
    has_value = np.arange(dim) < arrays.list_lengths(table["vector"])[:, None]
    matrix[has_value] = arrays.flat_values(table["vector"])
    return matrix


class SortedBlock:
    """Vectors sorted by descending norm. ``scored`` counts inner products computed after pruning."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        r_factor = np.linalg.qr(self._vectors.astype(float), mode="r")
        _, singular_values, singular_vectors = np.linalg.svd(
            r_factor, full_matrices=False
        )
        energy = np.cumsum(singular_values**2)
        self._head = singular_vectors[
            : np.searchsorted(energy, _HEAD_ENERGY * energy[-1]) + 1
        ]
        self._summaries = self._summarize(self._vectors)
        self.scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query ids, vector ids and scores."""
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)
        norms = np.linalg.norm(queries, axis=1)
        summaries = self._summarize(queries)
        for start in range(0, len(self._ids), _VECTOR_BATCH_SIZE):
            upper_bounds = norms * self._lengths[start]
            thresholds = scores[:, -1] - _MARGIN * upper_bounds
            active = np.flatnonzero(upper_bounds >= thresholds)
            if not len(active):
                break
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            is_candidate = (
                summaries[active] @ self._summaries[batch].T >= thresholds[active, None]
            )
            query_idx, vector_idx = np.nonzero(
                is_candidate & (query_ids[active, None] != self._ids[batch])
            )
            query_idx = active[query_idx]
            vector_idx = vector_idx + start
            _merge_top_k(
                scores,
                ids,
                query_idx,
                self._score(queries, query_idx, vector_idx),
                self._ids[vector_idx],
            )
        query_idx, rank_idx = np.nonzero(scores > _NO_SCORE)
        return np.stack(
            [
                query_ids[query_idx],
                ids[query_idx, rank_idx],
                scores[query_idx, rank_idx],
            ]
        )

    def _summarize(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's projection onto the leading singular vectors, and its residual norm.

        The inner product of two summaries is an upper bound on the exact score.
        """
        projected = vectors @ self._head.T
        return np.column_stack(
            [projected, np.linalg.norm(vectors - projected @ self._head, axis=1)]
        )

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        self.scored += len(query_idx)
        scores = np.empty(len(query_idx), np.int64)
        batch_size = _SCORING_BATCH_ELEMENTS // queries.shape[1] + 1
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self._vectors[vector_idx[batch]]
            )
        return scores


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new matches into each query's sorted top-k ``scores`` and ``ids``, in place."""
    num_queries, k = scores.shape
    is_candidate = new_scores >= scores[query_idx, -1]
    query_idx = np.concatenate(
        [np.arange(num_queries).repeat(k), query_idx[is_candidate]]
    )
    all_scores = np.concatenate([scores.ravel(), new_scores[is_candidate]])
    all_ids = np.concatenate([ids.ravel(), new_ids[is_candidate]])
    order = np.lexsort((all_ids, -all_scores, query_idx))
    top_k_idx = order[
        arrays.lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    scores[:], ids[:] = all_scores[top_k_idx], all_ids[top_k_idx]
