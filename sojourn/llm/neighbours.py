"""Approximate nearest neighbour search by cosine similarity, using stable projections and kd-trees.

Based on Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional
Euclidean space with a tiny index", VLDB 2014. Unit vectors are projected onto a few Gaussian
directions, so the squared projected distance between two vectors is their squared distance times a
chi-square variable. The search verifies candidates in order of projected distance and stops once
any point closer than the current k-th best would have been found with high probability.

The index is a table of kd-tree leaves in shards of bounded size. Queries run against every shard in
blocks, so each task holds one shard and one block regardless of the size of either table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.columns import is_finite
from sojourn.llm.workspace import Workspace, materialize

_LEAF_SCHEMA = (
    "dimension int, shard bigint, low array<double>, high array<double>, "
    "vec_ids array<bigint>, vectors array<double>"
)
# Queries per vectorized shard search. Limits the size of intermediate arrays.
_QUERY_BATCH_SIZE = 256
# Tolerance for rounding error in the squared distance between a query and an exact duplicate.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ProjectionIndex:
    """Materialized kd-tree ``leaves`` of all shards and the parameters for projecting queries."""

    leaves: DataFrame
    shards: int
    projections: int
    seed: int

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = 0.99,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema as the indexed vectors. A query never matches its own id.
        Each true neighbour is found with probability at least ``confidence``; use 1 for an exact
        search. The score is the cosine similarity of the original vectors, with ties broken by
        the smaller id. If a query has fewer than ``k`` candidates, all are returned.
        """
        quantile = chi_square_quantile(confidence, self.projections)
        projections, seed = self.projections, self.seed

        def search_shard(leaves: pa.Table, block: pa.Table) -> pa.Table:
            batches = (
                block[start : start + _QUERY_BATCH_SIZE]
                for start in range(0, len(block) or 1, _QUERY_BATCH_SIZE)
            )
            return pa.concat_tables(
                _search_shard(leaves, batch, k, quantile, projections, seed)
                for batch in batches
            )

        valid_queries = materialize(_filter_valid_vectors(queries))
        n_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
        replicated_queries = valid_queries.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        group_keys = "dimension", "shard", "block"
        candidates = (
            self.leaves.withColumn("block", _explode_partition_ids(n_blocks))
            .groupBy(*group_keys)
            .cogroup(replicated_queries.groupBy(*group_keys))
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    projections: int = 12,
    shard_rows: int = 4096,
    leaf_rows: int = 64,
    seed: int = 0,
) -> ProjectionIndex:
    """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero, or contain null
    or non-finite values. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Only vectors of the same dimension are compared.
    """

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        points = _to_matrix(rows["embedding"], key[0].as_py())
        projected = _project(points, projections, seed)
        leaves = _build_kd_leaves(projected, np.argsort(ids), leaf_rows)
        return pa.table(
            {
                "dimension": pa.repeat(key[0], len(leaves)),
                "shard": pa.repeat(key[1], len(leaves)),
                "low": [projected[leaf].min(axis=0) for leaf in leaves],
                "high": [projected[leaf].max(axis=0) for leaf in leaves],
                "vec_ids": [ids[leaf] for leaf in leaves],
                "vectors": [points[leaf].ravel() for leaf in leaves],
            }
        )

    with Workspace(vectors.sparkSession) as workspace:
        valid_vectors = workspace.store(_filter_valid_vectors(vectors))
        n_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)
        sharded = valid_vectors.withColumn(
            "shard", _hash_partition_id(n_shards)
        ).groupBy("dimension", "shard")
        leaves = materialize(sharded.applyInArrow(build_shard, _LEAF_SCHEMA))
    return ProjectionIndex(leaves, n_shards, projections, seed)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""
    if probability >= 1:
        return math.inf
    shape = degrees_of_freedom / 2
    low = 0.0
    high = 10.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        # Series expansion of the regularised lower incomplete gamma function.
        cdf = sum(
            math.exp(
                (shape + n) * math.log(middle / 2)
                - middle / 2
                - math.lgamma(shape + n + 1)
            )
            for n in range(int(middle) + 50)
        )
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id)", "cast(embedding AS array<double>)")
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    is_valid = (
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    deduplicated = (
        typed.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return deduplicated.withColumn("dimension", F.size("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(n_partitions - 1).cast("bigint"))
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _rescale_vectors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, rescaled by powers of two to avoid overflow when squaring."""
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points, np.sqrt(np.square(points).sum(axis=1))


def _project(points: np.ndarray, projections: int, seed: int) -> np.ndarray:
    points, norms = _rescale_vectors(points)
    directions = np.random.default_rng(seed).standard_normal(
        (points.shape[1], projections)
    )
    return (points / norms[:, None]) @ directions


def _build_kd_leaves(
    projected: np.ndarray, indices: np.ndarray, leaf_rows: int
) -> list[np.ndarray]:
    """Recursively split rows at the median of the widest axis until each group fits in a leaf."""
    if len(indices) <= leaf_rows:
        return [indices]
    split_axis = np.ptp(projected[indices], axis=0).argmax()
    halves = np.array_split(
        indices[np.argsort(projected[indices, split_axis], kind="stable")], 2
    )
    return [
        leaf for half in halves for leaf in _build_kd_leaves(projected, half, leaf_rows)
    ]


def _search_shard(
    leaves: pa.Table,
    batch: pa.Table,
    k: int,
    quantile: float,
    projections: int,
    seed: int,
) -> pa.Table:
    """Run a vectorized top-k search of one shard, visiting each query's nearest leaves first."""
    query_ids = batch["vec_id"].to_numpy()
    best_ids = np.zeros((len(batch), k), np.int64)
    best_scores = np.full((len(batch), k), -np.inf)
    if len(leaves) and len(batch):
        dimension = batch["dimension"][0].as_py()
        queries, query_norms = _rescale_vectors(
            _to_matrix(batch["embedding"], dimension)
        )
        points, norms = _rescale_vectors(_to_matrix(leaves["vectors"], dimension))
        proj_queries, proj_points = (
            _project(matrix, projections, seed) for matrix in (queries, points)
        )
        ids_by_leaf = leaves["vec_ids"].combine_chunks()
        ids = ids_by_leaf.flatten().to_numpy()
        leaf_sizes = ids_by_leaf.value_lengths().to_numpy()
        leaf_starts = np.cumsum(leaf_sizes) - leaf_sizes
        positions = np.arange(leaf_sizes.max())
        boxes = zip(
            _to_matrix(leaves["low"], projections),
            _to_matrix(leaves["high"], projections),
        )
        leaf_sq_dists = np.array(
            [
                np.square(proj_queries - proj_queries.clip(*box)).sum(axis=1)
                for box in boxes
            ]
        )

        for leaf_idx in np.argsort(leaf_sq_dists, axis=0, kind="stable"):
            # Early termination: each query stops beyond this squared projected distance.
            sq_radius = quantile * (
                np.maximum(2 - 2 * best_scores[:, -1], 0) + _ROUNDING_TOLERANCE
            )
            active = np.flatnonzero(
                leaf_sq_dists[leaf_idx, np.arange(len(batch))] <= sq_radius
            )
            if not len(active):
                break
            in_bounds = positions < leaf_sizes[leaf_idx[active], None]
            rows = np.where(
                in_bounds, leaf_starts[leaf_idx[active], None] + positions, 0
            )
            deltas = proj_points[rows] - proj_queries[active, None]
            in_radius = (
                np.einsum("qpd,qpd->qp", deltas, deltas) <= sq_radius[active, None]
            )
            is_candidate = (
                in_bounds & in_radius & (ids[rows] != query_ids[active, None])
            )
            query_idx = active[np.nonzero(is_candidate)[0]]
            point_idx = rows[is_candidate]
            scores = np.full(rows.shape, -np.inf)
            dot_products = np.einsum("pd,pd->p", queries[query_idx], points[point_idx])
            scores[is_candidate] = dot_products / (
                query_norms[query_idx] * norms[point_idx]
            )

            needs_update = scores.max(axis=1) >= best_scores[active, -1]
            active = active[needs_update]
            all_scores = np.hstack([best_scores[active], scores[needs_update]])
            all_ids = np.hstack([best_ids[active], ids[rows[needs_update]]])
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            best_scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
            best_ids[active] = np.take_along_axis(all_ids, top_k, axis=1)
    has_match = best_scores > -np.inf
    matched_query_ids = query_ids[np.nonzero(has_match)[0]]
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": best_ids[has_match],
            "score": best_scores[has_match],
        }
    )
