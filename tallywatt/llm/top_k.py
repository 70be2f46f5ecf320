"""Exact top-k search by inner product, using distributed histogram selection.

Each *tile* pairs a block of queries with a block of candidates and is scored with one matrix multiplication. The
score matrix is never shuffled. Instead, each pass aggregates a per-query histogram over the range containing the kth
score, and the next pass narrows the range to that score's bin, until a bin is one value wide. A final pass emits the
pairs that meet the resulting threshold.

Pairs involving an *oversized* vector, whose scores may overflow a long, are tiled separately and scored with
arbitrary-precision integers. Each query's top k from those tiles are ranked together with the final pass's output.
"""

import heapq
import math
import operator
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallywatt.llm.support.columns import count_partitions
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.llm.support.tasks import Columns, map_slices

# Below this squared norm, every inner product fits in a long.
_MAX_SQUARED_NORM = 2.0**62
_SQUARED_NORM_SQL = "aggregate({}, 0D, (total, x) -> total + double(x) * x)"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component x of ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. If a row's scores could
    overflow a long, ``vector`` is null and ``oversized`` holds the scale and the embedding instead.
    """
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    # A null component makes the predicate null, and Spark orders NaN above infinity, so both are filtered out.
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    fits_in_long = (
        expr(_SQUARED_NORM_SQL.format(f"transform(embedding, x -> {scale} * x)"))
        < _MAX_SQUARED_NORM
    )
    vector = when(fits_in_long, expr(f"transform(embedding, x -> floor({scale} * x))"))
    oversized = when(~fits_in_long, struct(lit(scale).alias("scale"), "embedding"))
    return valid_df.select(
        "vec_id", vector.alias("vector"), oversized.alias("oversized")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile: tuple[int, int] = (256, 4096),
    bin_bits: int = 8,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query, as query_id, rank (1-based), vec_id and score.

    Both inputs must come from :func:`quantize`. Candidates with the query's own id are excluded, and ties are broken
    by the smaller id. Shorter vectors are zero-padded. Neither queries nor candidates are deduplicated. Other columns
    are ignored, and the result is empty if either input is. ``tile`` (queries, candidates) and ``bin_bits`` trade
    memory against the number of passes and don't affect the result.

    Scores are exact. ``score`` is null if it overflows a long; ``score_digits`` always holds it as a decimal string.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    with Scratch(queries.sparkSession) as scratch:
        input_dfs = [
            scratch.table(
                df.select(
                    monotonically_increasing_id().alias("row"),
                    "vec_id",
                    "vector",
                    "oversized",
                )
            )
            for df in (queries, candidates)
        ]
        (
            (query_count, candidate_count),
            oversized_counts,
            (max_query_norm, max_candidate_norm),
        ) = zip(*map(_compute_vector_stats, input_dfs))
        queries, candidates = (
            df.where("oversized IS NULL").drop("oversized") for df in input_dfs
        )
        bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
        query_blocks = count_partitions(query_count, tile[0])
        candidate_blocks = count_partitions(candidate_count, tile[1])
        candidate_blocks_df = scratch.table(
            _group_into_blocks(candidates, candidate_blocks).toDF("block", "candidates")
        )

        def map_tiles(
            state: DataFrame, reduce_tile: Callable[..., Columns], ddl: str
        ) -> DataFrame:
            tiles = _build_tiles(
                state, query_blocks, candidate_blocks_df, candidate_blocks
            )
            return map_slices(tiles, partial(_score_tiles, bound, reduce_tile), ddl)

        # Invariant: (kth score >> shift) lies in [low, low + bins) and is the ``wanted``-th highest in that range.
        shift, bins = max(bound.bit_length() + 1 - bin_bits, 0), 1 << bin_bits
        state = queries.withColumns(
            {"low": lit(-bins // 2).cast("long"), "wanted": lit(k).cast("long")}
        )
        while bins > 1:
            histograms = map_tiles(
                state,
                partial(_compute_histograms, shift, bins),
                "row long, bin long, count long",
            )
            refine_bits = min(shift, bin_bits)
            state = scratch.table(_narrow_score_ranges(state, histograms, refine_bits))
            shift, bins = shift - refine_bits, 1 << refine_bits

        top_scores = map_tiles(
            state,
            _select_top_scores,
            "row long, query_id long, vec_id long, score long",
        )
        pairs = top_scores.withColumn("score", col("score").cast("string"))
        return stored(
            _rank_top_k(
                (
                    pairs.union(_score_oversized_pairs(*input_dfs, k, tile))
                    if any(oversized_counts)
                    else pairs
                ),
                k,
            )
        )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the counts of regular and oversized vectors, and the maximum norm of the regular ones."""
    max_norm_sql = f"sqrt(nvl(max({_SQUARED_NORM_SQL.format('vector')}), 0))"
    return vectors.selectExpr("count(vector)", "count(oversized)", max_norm_sql).first()


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("row").orderBy(*map(desc, _numeric_sort_keys()), "vec_id")
    )
    score_cols = col("score").try_cast("long").alias("score"), col("score").alias(
        "score_digits"
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", *score_cols).where(
        col("rank") <= k
    )


def _build_tiles(
    queries: DataFrame,
    query_blocks: int,
    candidate_blocks_df: DataFrame,
    candidate_blocks: int,
) -> DataFrame:
    block_ids = explode(sequence(lit(0).cast("long"), lit(candidate_blocks - 1))).alias(
        "block"
    )
    # Force a sort-merge join: Spark estimates the queries' size before the explode and might broadcast all the copies.
    tiles = (
        _group_into_blocks(queries, query_blocks)
        .select("rows", block_ids)
        .join(candidate_blocks_df.hint("merge"), "block")
    )
    return tiles.select("rows", "candidates")


def _group_into_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    """Bucket rows by a hash of their unique row id, so duplicate vectors don't skew the block sizes."""
    return vectors.groupBy(pmod(xxhash64("row"), lit(num_blocks))).agg(
        collect_list(struct("*")).alias("rows")
    )


def _narrow_score_ranges(
    state: DataFrame, histograms: DataFrame, refine_bits: int
) -> DataFrame:
    """Narrow each query's range to the bin containing its kth score, or its lowest score if it has fewer than k."""
    bin_desc_window = Window.partitionBy("row").orderBy(desc("bin"))
    bin_counts = histograms.groupBy("row", "bin").agg(F.sum("count").alias("count"))
    bin_counts = bin_counts.withColumn(
        "above", F.sum("count").over(bin_desc_window) - col("count")
    )
    top_bins = bin_counts.join(state.select("row", "wanted"), "row").where(
        "above < wanted"
    )
    kth_bins = top_bins.groupBy("row").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    state_updates = {
        "low": expr(f"(low + bin) * {1 << refine_bits}"),
        "wanted": expr("wanted - above"),
    }
    return state.join(kth_bins, "row").withColumns(state_updates).select(*state.columns)


def _score_tiles(
    bound: int,
    reduce_tile: Callable[..., Columns],
    query_blocks: pa.Array,
    candidate_blocks: pa.Array,
) -> Iterator[Columns]:
    # Matrix multiplication is much faster in float64 than in int64, and every partial sum is exact below 2**53.
    dtype = np.float64 if bound < 2**53 else np.int64
    for queries, candidates in zip(query_blocks, candidate_blocks, strict=True):
        queries, candidates = queries.values, candidates.values
        candidates = candidates.take(candidates.field("vec_id").to_numpy().argsort())
        left, right = (
            _to_matrix(block.field("vector"), dtype) for block in (queries, candidates)
        )
        common_dims = min(left.shape[1], right.shape[1])
        scores = (left[:, :common_dims] @ right[:, :common_dims].T).astype(np.int64)
        state = {
            name: queries.field(name).to_numpy()[:, None]
            for name in ("row", "vec_id", "low", "wanted")
        }
        yield reduce_tile(state, candidates.field("vec_id").to_numpy(), scores)


def _to_matrix(vectors: pa.ListArray, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _compute_histograms(
    shift: int,
    bins: int,
    state: dict[str, np.ndarray],
    ids: np.ndarray,
    scores: np.ndarray,
) -> Columns:
    """Return each query's non-empty bins, pruning those that this tile alone proves to be below the kth score."""
    scores >>= shift
    in_range = (
        (scores >= state["low"])
        & (scores < state["low"] + bins)
        & (ids != state["vec_id"])
    )
    scores += np.arange(len(scores))[:, None] * bins - state["low"]
    counts = np.bincount(scores[in_range], minlength=len(scores) * bins).reshape(
        -1, bins
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < state["wanted"]))
    return state["row"][query_idx, 0], bin_idx, counts[query_idx, bin_idx]


def _select_top_scores(
    state: dict[str, np.ndarray], ids: np.ndarray, scores: np.ndarray
) -> Columns:
    """Select all scores above the kth score, plus up to ``wanted`` ties in id order."""
    not_self = ids != state["vec_id"]
    is_tie = (scores == state["low"]) & not_self
    is_selected = (scores > state["low"]) & not_self | is_tie & (
        is_tie.cumsum(axis=1) <= state["wanted"]
    )
    query_idx, candidate_idx = is_selected.nonzero()
    return (
        state["row"][query_idx, 0],
        state["vec_id"][query_idx, 0],
        ids[candidate_idx],
        scores[is_selected],
    )


def _score_oversized_pairs(
    queries: DataFrame, candidates: DataFrame, k: int, tile: tuple[int, int]
) -> DataFrame:
    """Return each query's top k per tile among pairs involving an oversized vector. Scores are decimal strings."""

    def cross_join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        left_blocks = count_partitions(left.count(), tile[0])
        right_blocks = count_partitions(right.count(), tile[1])
        return _build_tiles(
            left,
            left_blocks,
            _group_into_blocks(right, right_blocks).toDF("block", "candidates"),
            right_blocks,
        )

    is_oversized = isnotnull("oversized")
    oversized_query_tiles = cross_join_blocks(queries.where(is_oversized), candidates)
    oversized_candidate_tiles = cross_join_blocks(
        queries.where(~is_oversized), candidates.where(is_oversized)
    )
    ddl = "row long, query_id long, vec_id long, score string"
    return map_slices(
        oversized_query_tiles.union(oversized_candidate_tiles),
        partial(_top_k_per_tile, k),
        ddl,
    )


def _top_k_per_tile(
    k: int, query_blocks: pa.Array, candidate_blocks: pa.Array
) -> Iterator[Columns]:
    for queries, candidates in zip(query_blocks, candidate_blocks, strict=True):
        candidate_vectors, top_rows = [
            (row["vec_id"], _quantize_embedding(row)) for row in candidates.as_py()
        ], []
        for query in queries.as_py():
            query_id, query_vector = query["vec_id"], _quantize_embedding(query)
            scores = (
                (sum(map(operator.mul, query_vector, vector)), -vec_id)
                for vec_id, vector in candidate_vectors
                if vec_id != query_id
            )
            top_rows += [
                (query["row"], query_id, -negated_id, str(score))
                for score, negated_id in heapq.nlargest(k, scores)
            ]
        if top_rows:
            yield list(zip(*top_rows, strict=True))


def _quantize_embedding(row: dict) -> list[int]:
    if row["oversized"] is None:
        return row["vector"]
    scale = row["oversized"]["scale"]
    embedding = row["oversized"]["embedding"]
    # A component large enough to overflow a double when scaled is already an integer.
    return [
        math.floor(scale * x) if math.isfinite(scale * x) else scale * int(x)
        for x in embedding
    ]


def _numeric_sort_keys() -> tuple[Column, Column]:
    """Return sort keys that order string-encoded scores numerically."""
    signed_length = expr("IF(startswith(score, '-'), -length(score), length(score))")
    return signed_length, expr(
        "IF(startswith(score, '-'), translate(score, '0123456789', '9876543210'), score)"
    )
