"""Exact top-k search by inner product, with the no-random-access algorithm (Fagin, Lotem and Naor, PODS 2001).

Candidates and queries are both partitioned into blocks of bounded size, so neither is broadcast. Each task sorts one
candidate block into a list per dimension and searches it with one query block. Spark merges the per-block results.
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
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from fraudloom.llm import arrays

# Scan depths, as fractions of the list length, at which the bounds are compared.
_DEPTHS = (1 / 64, 1 / 16, 1 / 4, 1 / 2, 3 / 4, 15 / 16, 63 / 64, 1)
_QUERY_BATCH_SIZE = 128
_EXACT_DOUBLE_LIMIT = 2.0**52


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Compute `floor(scale * x)` for each component, using doubles to avoid overflow."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled).cast("double")
        ).otherwise(scaled)

    return transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = True,
    block_rows: int = 8192
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer-valued `vector`. Ties go to the smaller ID, and `skip_own` excludes
    the candidate with the same ID as the query. If there are fewer than `k` candidates, all are returned.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Short vectors are
    zero-padded. Duplicate IDs keep the lexicographically smallest vector. A score that overflows 64 bits is
    ranked correctly but returned as null.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_query_blocks, num_candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    tile_keys = ("query_block", "candidate_block")
    grouped_queries = _replicate_to_tiles(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).groupBy(*tile_keys)
    grouped_candidates = _replicate_to_tiles(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    ).groupBy(*tile_keys)
    search = partial(_search_tile, k=k + skip_own)
    matches_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search, "query_id long, vec_id long, rounded double, score long"
    )
    if skip_own:
        matches_df = matches_df.filter(col("query_id") != col("vec_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("rounded"), desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """An index of matrix rows with one descending and one ascending list per dimension.

    A query scans the descending list where its component is positive and the ascending list where it is negative.
    Every list therefore yields its largest contributions first, and all weights are non-negative.
    """

    def __init__(self, matrix: np.ndarray):
        signed_matrix = np.hstack([matrix, -matrix])
        self.rows = np.argsort(-signed_matrix, axis=0, kind="stable")
        self.values = np.take_along_axis(signed_matrix, self.rows, axis=0)

    def winners(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices, unranked, and its scan depth. Ties go to earlier rows.

        If a row has not been seen in a list yet, its value is bounded by the list's minimum and the last value read.
        A query terminates once only `k` rows have an upper bound at or above the k-th highest lower bound.
        """
        num_rows, num_lists = self.values.shape
        # Scale the scores so that adding the tie-breaker makes them unique.
        weights = (
            np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]) * num_rows
        )
        tie_break = np.arange(num_rows)[::-1].astype(self.values.dtype)
        min_values = np.tile(self.values[-1], (num_rows, 1))
        seen = np.zeros((num_rows, num_lists), dtype=bool)
        top_indices = np.empty((len(queries), k), dtype=np.int64)
        depths = np.empty(len(queries), dtype=np.int64)
        active_queries = np.arange(len(queries))
        prev_depth = 0
        for depth in sorted({math.ceil(num_rows * fraction) for fraction in _DEPTHS}):
            np.put_along_axis(
                min_values,
                self.rows[prev_depth:depth],
                self.values[prev_depth:depth],
                axis=0,
            )
            np.put_along_axis(seen, self.rows[prev_depth:depth], True, axis=0)
            lower = weights[active_queries] @ min_values.T + tie_break
            upper = (
                weights[active_queries]
                @ np.where(seen, min_values, self.values[depth - 1]).T
                + tie_break
            )
            candidate_mask = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            is_done = np.count_nonzero(candidate_mask, axis=1) == k
            top_indices[active_queries[is_done]] = np.nonzero(candidate_mask[is_done])[
                1
            ].reshape(-1, k)
            depths[active_queries[is_done]] = depth
            active_queries = active_queries[~is_done]
            prev_depth = depth
            if not len(active_queries):
                break
        return top_indices, depths


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it once per block of the other input."""
    block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return df.withColumn(block_col, block).withColumn(
        other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )


def _search_tile(asked: pa.Table, offered: pa.Table, *, k: int) -> pa.Table:
    matches = {"query_id": [], "vec_id": [], "score": []}
    if len(asked) and len(offered):
        width = max(
            int(np.diff(arrays.flatten_list_array(table["vector"])[1]).max(initial=1))
            for table in (asked, offered)
        )
        (query_ids, queries), (vec_ids, candidates) = _to_vector_matrix(
            asked, width
        ), _to_vector_matrix(offered, width)
        if (
            float(np.abs(queries).max())
            * float(np.abs(candidates).max())
            * candidates.size
            >= _EXACT_DOUBLE_LIMIT
        ):
            queries, candidates = (
                np.frompyfunc(int, 1, 1)(matrix) for matrix in (queries, candidates)
            )
        sorted_lists = SortedLists(candidates)
        k = min(k, len(candidates))
        for chunk in arrays.chunk_by_size(
            np.ones(len(queries), dtype=np.int64), _QUERY_BATCH_SIZE
        ):
            top_indices, _ = sorted_lists.winners(queries[chunk], k)
            matches["query_id"] += np.repeat(query_ids[chunk], k).tolist()
            matches["vec_id"] += vec_ids[top_indices].ravel().tolist()
            matches["score"] += map(
                int,
                (candidates[top_indices] * queries[chunk, None]).sum(axis=2).ravel(),
            )
    rounded_scores = pa.array(map(float, matches["score"]), pa.float64())
    matches["score"] = [
        score if -(2**63) <= score < 2**63 else None for score in matches["score"]
    ]
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in matches.items()}
        | {"rounded": rounded_scores}
    )


def _to_vector_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in ascending order and the lexicographically smallest vector for each."""
    values, offsets = arrays.flatten_list_array(table["vector"])
    matrix = np.zeros((len(table), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    if (values != np.floor(values)).any():
        raise ValueError("vectors must hold whole numbers; see quantize()")
    order = np.lexsort(matrix.T[::-1])
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    return ids, matrix[order[first_indices]]
