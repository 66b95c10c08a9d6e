"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Candidates and
queries are hash-partitioned into blocks of bounded size. Each task searches one candidate block for
one query block, and Spark merges the per-block top-k results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.vectors import (
    as_exact_dtype,
    as_matrix,
    is_finite,
    max_dimension,
    deduplicate_by_id,
    rows_per_block,
)
from tallyhouse.sources.scratch import checkpointed_with_totals

QUERY_BATCH_SIZE = 128

_NO_SCORE = np.iinfo(np.int64).min
# Overflow sentinel: scores saturate at plus or minus this value.
_OVERFLOW = np.iinfo(np.int64).max
_MATCH_COLUMNS = ["query_id", "match_id", "score"]


def threshold_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    row_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `match_id` and `score`.

    Vectors hold integers of any magnitude (see `vectors.quantize`), and scores are exact. The job
    fails only if a returned score would overflow a long. Ties are broken by the smaller id, a query
    never matches its own id, and all candidates are returned if there are fewer than `k`.
    `block_rows` defaults to a size based on the data and the cluster, and does not affect results.

    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Rows
    are dropped if the id or vector is null, or if any component is null or non-finite. The result
    is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    pruned_df = _prune_duplicate_candidates(
        deduplicate_by_id(candidates, row_id, vector), k
    )
    query_blocks_df, n_query_blocks = _assign_blocks(
        deduplicate_by_id(queries, row_id, vector), 1, block_rows
    )
    candidate_blocks_df, n_blocks = _assign_blocks(pruned_df, n_cores, block_rows)
    query_blocks_df = query_blocks_df.withColumnRenamed(
        "block", "query_block"
    ).withColumn("block", _explode_block_ids(n_blocks))
    candidate_blocks_df = candidate_blocks_df.withColumn(
        "query_block", _explode_block_ids(n_query_blocks)
    )
    block_top_k_df = (
        query_blocks_df.groupBy("query_block", "block")
        .cogroup(candidate_blocks_df.groupBy("query_block", "block"))
        .applyInArrow(
            partial(_search_block, k=k), "query_id long, match_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    ranked_df = block_top_k_df.withColumn("rank", F.row_number().over(rank_window))
    error_message = F.format_string(
        "the score of %d and %d does not fit a long", "query_id", "match_id"
    )
    score = F.when(F.abs("score") < _OVERFLOW, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    top_k_df = ranked_df.filter(F.col("rank") <= k)
    return top_k_df.select("query_id", "rank", "match_id", score.alias("score"))


def _prune_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the `k` smallest ids per distinct vector, plus one in case a query matches itself.

    Spark applies this limit in each task before the shuffle, so heavy duplication causes no skew.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _assign_blocks(
    df: DataFrame, target_blocks: int, block_rows: int | None
) -> tuple[DataFrame, int]:
    """Return the valid vectors with a hash-assigned `block` column, and the number of blocks."""
    valid_df = df.filter(is_finite("vector"))
    checkpointed_df, (n_rows, width) = checkpointed_with_totals(
        valid_df, F.count("*"), F.max(F.size("vector"))
    )
    n_blocks = max(
        1,
        math.ceil(
            n_rows / (block_rows or rows_per_block(n_rows, width, target_blocks))
        ),
    )
    return (
        checkpointed_df.withColumn(
            "block", F.pmod(F.xxhash64("id"), n_blocks).cast("int")
        ),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_block(queries: pa.Table, candidates: pa.Table, *, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        width = max(
            max_dimension(queries["vector"]), max_dimension(candidates["vector"]), 1
        )
        index = SortedLists(
            candidates["id"].to_numpy(), as_matrix(candidates["vector"], width)
        )
        for batch in queries.to_batches(QUERY_BATCH_SIZE):
            matches.append(
                index.search(
                    batch["id"].to_numpy(), as_matrix(batch["vector"], width), k
                )
            )
    return pa.table(list(np.ascontiguousarray(np.hstack(matches))), _MATCH_COLUMNS)


class SortedLists:
    """Index over a block of candidates, with one list per dimension sorted by component value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0).astype(np.float64)
        self.n_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` matches as three rows: query id, match id and score.

        A query scans each list from the top or bottom, depending on its sign in that dimension.
        Queries advance in lockstep, so each step scores its new candidates in one matrix product.
        The components at the current depth give an upper bound on the score of any unseen
        candidate, and a query terminates once its kth score exceeds that threshold. The comparison
        is strict because an unseen candidate could tie and have a smaller id.
        """
        pos_weights = np.maximum(queries, 0.0)
        neg_weights = np.minimum(queries, 0.0)
        magnitude = (pos_weights - neg_weights) @ np.abs(self.values[[0, -1]]).max(
            axis=0
        )

        top_k = np.empty((3, 0), np.int64)
        kth_score = np.full(len(queries), _NO_SCORE)
        active = np.arange(len(queries))
        is_unseen = np.ones(len(self.ids), bool)
        depth = 0
        while active.size and is_unseen.any():
            scan_range = slice(depth, depth := min(2 * depth + 1, len(self.ids)))
            top_rows = self.rows[::-1][scan_range, (queries[active] >= 0).any(axis=0)]
            bottom_rows = self.rows[scan_range, (queries[active] < 0).any(axis=0)]
            new_rows = np.union1d(top_rows, bottom_rows)
            new_rows = new_rows[is_unseen[new_rows]]
            is_unseen[new_rows] = False

            scores = _compute_exact_scores(queries[active], self.vectors[new_rows])
            scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            self.n_scored += scores.size
            query, match = _find_top_k_candidates(scores, kth_score[active], k)
            new_matches = np.stack(
                [active[query], self.ids[new_rows[match]], scores[query, match]]
            )
            top_k, ranks = _top_k_per_query(np.hstack([top_k, new_matches]), k)
            kth_score[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]

            threshold = (
                pos_weights @ self.values[-depth] + neg_weights @ self.values[depth - 1]
            )
            active = active[~(kth_score > threshold + 1e-12 * magnitude)[active]]
        return np.stack([query_ids[top_k[0]], top_k[1], top_k[2]])


def _compute_exact_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all inner products as int64. Only batches with very large values take a slow path."""
    max_abs = [
        np.abs(matrix.astype(float)).max(axis=0, initial=1)
        for matrix in (queries, candidates)
    ]
    score_bound = 1.01 * np.dot(*max_abs)
    products = (
        as_exact_dtype(queries, score_bound) @ as_exact_dtype(candidates, score_bound).T
    )
    if products.dtype == object:
        products = products.clip(-_OVERFLOW, _OVERFLOW)
    return products.astype(np.int64)


def _find_top_k_candidates(
    scores: np.ndarray, kth_score: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of scores that could still be in their row's top `k`."""
    min_score = np.maximum(kth_score, _NO_SCORE + 1)
    if scores.shape[1] > k:
        min_score = np.maximum(min_score, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero(scores >= min_score[:, None])


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` matches and their 0-based ranks."""
    query, match_id, score = matches
    matches = matches[:, np.lexsort((match_id, -score, query))]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    return matches[:, ranks < k], ranks[ranks < k]
