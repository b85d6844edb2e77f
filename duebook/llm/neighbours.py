"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A classifier assigns each vector to one partition and routes each query to its most probable
partitions, where candidates are reranked by exact score. The probe count is calibrated against an
exhaustive search. Large partitions and their queries are salted into blocks, so task memory stays
bounded regardless of skew.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from duebook.llm.arrays import lengths_to_offsets
from duebook.llm.router import Router, train_router
from duebook.llm.sampling import hashed_sample
from duebook.llm.tasks import Columns, with_computed_columns
from duebook.sources.scratch import materialize

SAMPLE_ROWS = 16_384
TRIAL_QUERIES = 400
BLOCK_BYTES = 16 << 20

_SAMPLE_ROWS_PER_PARTITION = 32
_SCORE_BATCH_SIZE = 2 << 20
# Upper bound on the rounding error of a cosine similarity computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class NeighbourIndex:
    """An index over ``vectors_df`` (``vec_id``, ``embedding``), trained on ``sample_rows`` rows.

    Rows with a null id are excluded from both queries and candidates, as are vectors that are null
    or zero, contain a null or non-finite component, or differ from the most common dimension.
    Rows are deduplicated, and other columns are ignored.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        block_bytes: int = BLOCK_BYTES,
    ):
        size_counts_df = (
            _filter_valid_vectors(vectors_df)
            .groupBy(F.size("embedding").alias("size"))
            .count()
        )
        self._dimensions, row_count = size_counts_df.orderBy(
            desc("count"), "size"
        ).first() or (0, 0)
        self.sizes = np.zeros(0, np.int64)
        if not row_count:
            return
        valid_df = self._fitting(vectors_df)
        sample = hashed_sample(
            valid_df, sample_rows, xxhash64("vec_id", "embedding"), row_count
        )
        sample = _l2_normalize(_to_scaled_matrix(sample.toArrow()["embedding"]))
        num_partitions = min(
            round(math.sqrt(row_count) / 2), len(sample) // _SAMPLE_ROWS_PER_PARTITION
        )
        self._router = train_router(sample, max(num_partitions, 1))
        self._block_rows = max(block_bytes // (8 * self._dimensions), 1)
        self._rows, self.sizes = self._routed(valid_df, probes=1, least_rows=0)

    def probes_for(self, recall: float, k: int, trials: int = TRIAL_QUERIES) -> int:
        """Return the minimum number of probes that reaches the target ``recall`` at ``k``.

        Recall is measured on ``trials`` indexed rows, using an exhaustive search as ground truth.
        """
        if self.sizes.sum() < 2:
            return 1
        vectors_df = self._rows.drop("partition")
        row_count = int(self.sizes.sum())
        queries_df = materialize(
            hashed_sample(vectors_df, trials, xxhash64("vec_id"), row_count)
        )
        ground_truth_df = self._nearest(queries_df, k, len(self.sizes)).select(
            "query_id", "partition"
        )
        matches = ground_truth_df.join(
            queries_df.toDF("query_id", "embedding"), "query_id"
        ).toArrow()
        if not len(matches):
            return 1
        ranking = self._router.ranking(
            _l2_normalize(_to_scaled_matrix(matches["embedding"]))
        )
        required_probes = (ranking == matches["partition"].to_numpy()[:, None]).argmax(
            axis=1
        ) + 1
        return int(np.quantile(required_probes, recall, method="higher"))

    def search(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision cosine
        ``score``. Ties are broken by ascending ``vec_id``. More than ``probes`` partitions are
        searched if they contain too few rows, so a query returns fewer than ``k`` results only when
        there are no more candidates.
        """
        if not len(self.sizes):
            return queries_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        neighbours_df = self._nearest(self._fitting(queries_df), k, probes)
        return neighbours_df.select("query_id", "rank", "vec_id", "score")

    def _fitting(self, vectors_df: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(vectors_df)
            .where(F.size("embedding") == self._dimensions)
            .distinct()
        )

    def _routed(
        self, vectors_df: DataFrame, probes: int, least_rows: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return one row per vector and routed ``partition``, and the row count per partition."""
        route_fn = partial(
            _route_to_partitions, self._router, probes, self.sizes, least_rows
        )
        routed_df = materialize(
            with_computed_columns(
                vectors_df, "embedding", route_fn, "routes array<int>"
            )
        )
        routed_df = routed_df.select(
            "vec_id", "embedding", explode("routes").alias("partition")
        )
        sizes = np.zeros(self._router.partitions, np.int64)
        for partition, size in routed_df.groupBy("partition").count().collect():
            sizes[partition] = size
        return routed_df, sizes

    def _nearest(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        queries_df, query_counts = self._routed(queries_df, probes, least_rows=k + 1)
        row_blocks = self._blocks(self.sizes)
        query_blocks = self._blocks(query_counts)
        vectors_df = _salt_and_replicate(
            self._rows, "row_block", row_blocks, "query_block", query_blocks
        )
        queries_df = _salt_and_replicate(
            queries_df, "query_block", query_blocks, "row_block", row_blocks
        )
        group_keys = "partition", "row_block", "query_block"
        candidates_df = (
            queries_df.groupBy(*group_keys)
            .cogroup(vectors_df.groupBy(*group_keys))
            .applyInArrow(
                lambda queries, vectors: _rerank(k, queries, vectors),
                "query_id long, vec_id long, score double, partition int",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return candidates_df.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )

    def _blocks(self, sizes: np.ndarray) -> Column:
        return lit((sizes // self._block_rows + 1).tolist())[col("partition")]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(embedding, lambda value: value != 0)
    )
    return vectors_df.where(is_valid).select(col("vec_id").cast("long"), "embedding")


def _salt_and_replicate(
    df: DataFrame,
    salt_col: str,
    num_salts: Column,
    replica_col: str,
    num_replicas: Column,
) -> DataFrame:
    """Hash each row into one block and replicate it for each block on the cogroup's other side."""
    salted_df = df.withColumn(salt_col, pmod(F.hash("vec_id"), num_salts))
    return salted_df.withColumn(
        replica_col, explode(sequence(lit(0), num_replicas - 1))
    )


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix, scaling each row by a power of two.

    This preserves cosine similarities exactly and keeps squared values within floating-point range.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _route_to_partitions(
    router: Router, probes: int, sizes: np.ndarray, least_rows: int, column: pa.Array
) -> Columns:
    ranking = router.ranking(_l2_normalize(_to_scaled_matrix(column)))
    probe_mask = np.tile(np.arange(router.partitions) < probes, (len(ranking), 1))
    if least_rows:
        probe_mask |= np.cumsum(sizes[ranking], axis=1) - sizes[ranking] < least_rows
    return {
        "routes": pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)), ranking[probe_mask]
        )
    }


def _rerank(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return the ``k`` nearest neighbours within a block of vectors for each query in a block."""
    query_idx = np.zeros(0, int)
    vector_idx = np.zeros(0, int)
    scores = np.zeros(0)
    if len(queries) and len(vectors):
        vectors = _drop_excess_duplicates(vectors.sort_by("vec_id"), k + 1)
        query_idx, vector_idx, scores = _select_candidates(k, queries, vectors)
        order = np.lexsort((vector_idx, -scores, query_idx))
        order = order[_rank_within_groups(query_idx[order]) < k]
        query_idx = query_idx[order]
        vector_idx = vector_idx[order]
        scores = scores[order]
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": vectors["vec_id"].take(vector_idx),
            "score": scores,
            "partition": vectors["partition"].take(vector_idx),
        }
    )


def _select_candidates(
    k: int, queries: pa.Table, vectors: pa.Table
) -> tuple[np.ndarray, ...]:
    """Shortlist top-k candidate pairs by matrix multiplication, then rescore each pair separately.

    Rounding in a matrix product depends on the pair's position, which would break exact ties.
    """
    query_matrix = _to_scaled_matrix(queries["embedding"])
    vector_matrix = _to_scaled_matrix(vectors["embedding"])
    query_norms = np.linalg.norm(query_matrix, axis=1)
    vector_norms = np.linalg.norm(vector_matrix, axis=1)
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    unit_vectors = _l2_normalize(vector_matrix).T
    kth = min(k, len(vector_matrix))
    results = []
    num_batches = len(query_matrix) * len(vector_matrix) // _SCORE_BATCH_SIZE + 1
    for batch_indices in np.array_split(np.arange(len(query_matrix)), num_batches):
        approx_scores = _l2_normalize(query_matrix[batch_indices]) @ unit_vectors
        non_self_mask = query_ids[batch_indices, None] != vector_ids
        approx_scores[~non_self_mask] = -np.inf
        min_scores = np.partition(approx_scores, -kth)[:, [-kth]] - _ROUNDING_TOLERANCE
        query_idx, vector_idx = np.nonzero(
            non_self_mask & (approx_scores >= min_scores)
        )
        query_idx = batch_indices[query_idx]
        dot_products = (query_matrix[query_idx] * vector_matrix[vector_idx]).sum(axis=1)
        results.append(
            (
                query_idx,
                vector_idx,
                dot_products / (query_norms[query_idx] * vector_norms[vector_idx]),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _drop_excess_duplicates(vectors: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first ``max_copies`` occurrences of each vector in a table sorted by id.

    Duplicates have equal scores and ties are broken by id, so later copies never reach the top k.
    """
    matrix = _to_scaled_matrix(vectors["embedding"])
    group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return vectors.take(
        np.sort(order[_rank_within_groups(group_ids[order]) < max_copies])
    )


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
