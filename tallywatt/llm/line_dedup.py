"""Drop lines that are repeated across many documents, such as menus, footers and licence notices.

Two Bloom filters record which line hashes were seen once and which twice. Only candidate lines that match the second
filter are grouped by text, which confirms the duplicates exactly and selects the first occurrence of each.

While the filter and the confirmed duplicates are small enough to broadcast (up to 268 million lines by default),
documents are not shuffled: see :mod:`tallywatt.llm.line_scan`. Beyond that, a broadcast filter would saturate. The
filter then stays sharded, and documents are partitioned once into blocks, to which the shards route lookup results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, struct

from tallywatt.llm.line_filters import BloomFilterPair, normalize_lines
from tallywatt.llm.line_scan import LINE_RESULT_SCHEMA, drop_lines_by_broadcast
from tallywatt.llm.support.arrays import factorize, sizes_to_segment_ids
from tallywatt.llm.support.blocks import (
    BLOCK_BYTES,
    ROW_BYTES,
    DocumentBlock,
    BlockPartitioner,
)
from tallywatt.llm.support.columns import text
from tallywatt.llm.support.tasks import Columns
from tallywatt.llm.support.texts import TextBuffer

BROADCAST_BYTES = 128 << 20


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    block_bytes: int = BLOCK_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on line feeds; a null or empty text counts as one empty line and becomes an empty string. A line's
    key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code points
    and occurs in at least ``min_docs`` documents, all its lines are dropped. ``keep_first`` retains the first
    occurrence in the document with the smallest id. Duplicate rows count as one document and get the same result;
    ties between different texts with the same id are broken deterministically. Other columns are passed through, and
    empty input gives empty output. ``block_bytes`` and ``broadcast_bytes`` limit memory usage.
    """
    if min_docs < 2:
        raise ValueError("A repeated line is in two documents at least")
    text_bytes = octet_length(text())
    line_count = text_bytes - octet_length(replace(text(), lit("\n"))) + 1
    total_bytes, total_lines = docs.agg(
        F.sum(text_bytes + ROW_BYTES), F.sum(line_count)
    ).first()
    broadcast_result = drop_lines_by_broadcast(
        docs, total_lines or 0, min_docs, min_length, keep_first, broadcast_bytes
    )
    if broadcast_result is not None:
        return broadcast_result

    blocks = BlockPartitioner(docs, total_bytes or 0, block_bytes)
    filters = BloomFilterPair(total_lines or 0)
    twice_seen = filters.build(
        blocks,
        lambda block: TextBuffer.of(normalize_lines(block.texts.lines())).hashes(),
    )
    candidates = blocks.visit(
        partial(_find_candidate_keys, filters),
        twice_seen,
        ddl="target long, key binary, docs long, first_id long",
    )
    eligible_candidates = candidates.where(f"length(string(key)) >= {min_length}")
    confirmed = _confirm_repeated_keys(
        eligible_candidates, min_docs, lanes=math.isqrt(blocks.count)
    )
    return blocks.with_results(
        partial(_remove_lines, keep_first), confirmed, LINE_RESULT_SCHEMA
    )


def _confirm_repeated_keys(
    candidates: DataFrame, min_docs: int, lanes: int
) -> DataFrame:
    """Return candidates whose key is in at least ``min_docs`` documents, flagging the block with its first occurrence.

    A hot key such as a footer may appear in every block. To limit skew, keys are salted into ``lanes`` buckets of
    blocks for the aggregation and the join, and only the partial sums are combined per key. At 100 TB, that is about
    5,000 rows per group in either stage.
    """
    occurrence = struct("first_id", "target", "docs")
    key_window = Window.partitionBy("key")
    # Both sides of the join read every column of this shuffle, so Spark reuses the exchange.
    salted = candidates.withColumn("lane", F.hash(col("target") % lanes)).repartition(
        "key", "lane"
    )
    partial_sums = salted.groupBy("key", "lane").agg(
        F.sum("docs").alias("total"), F.min(occurrence).alias("first")
    )
    totals = partial_sums.withColumns(
        {
            "total": F.sum("total").over(key_window),
            "first": F.min("first").over(key_window),
        }
    )
    confirmed = salted.join(totals.where(col("total") >= min_docs), ["key", "lane"])
    return confirmed.select(
        "target", "key", (occurrence == col("first")).alias("is_first")
    )


def _find_candidate_keys(
    filters: BloomFilterPair, block: DocumentBlock, twice_seen: pa.Table
) -> Iterator[tuple[int, bytes, int, int]]:
    """Yield one row per candidate key in a block, with its document count and first document id."""
    lines = block.texts.lines()
    keys = normalize_lines(lines).cast(pa.large_binary())
    occurrences = pa.table({"key": keys, "doc": sizes_to_segment_ids(lines.counts)})
    occurrences = occurrences.take(
        filters.suspects(TextBuffer.of(keys).hashes(), twice_seen)
    )
    for row in (
        occurrences.group_by("key", False)
        .aggregate([("doc", "count_distinct"), ("doc", "min")])
        .to_pylist()
    ):
        yield block.number, row["key"], row["doc_count_distinct"], block.ids[
            row["doc_min"]
        ]


def _remove_lines(
    keep_first: bool, block: DocumentBlock, confirmed: pa.Table
) -> Columns:
    lines = block.texts.lines()
    keys = normalize_lines(lines).cast(pa.large_binary())
    repeated_keys = confirmed["key"].cast(pa.large_binary())
    key_indices = pc.index_in(keys, repeated_keys).fill_null(-1).to_numpy()
    keep_mask = key_indices < 0
    if keep_first:
        repeated_indices = np.flatnonzero(~keep_mask)
        first_indices = repeated_indices[factorize(key_indices[repeated_indices])[1]]
        keep_mask[first_indices] = confirmed["is_first"].to_numpy()[
            key_indices[first_indices]
        ]
    kept_lines = lines.where(keep_mask)
    return kept_lines.joined("\n"), lines.counts, lines.counts - kept_lines.counts
