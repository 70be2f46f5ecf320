"""Drop repeated lines in three scans, without shuffling the documents.

The first scan builds the Bloom filters. The second probes the broadcast twice-seen filter and shuffles only the
candidate lines, which are confirmed by exact match. The third drops the confirmed lines by 128-bit fingerprint.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, min_by, xxhash64

from tallywatt.llm.line_filters import BITS_PER_LINE, BloomFilterPair, normalize_lines
from tallywatt.llm.support.arrays import (
    factorize,
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_runs,
)
from tallywatt.llm.support.blocks import BLOCK_BYTES
from tallywatt.llm.support.columns import doc_id_sort_key, count_partitions, text
from tallywatt.llm.support.hashing import combine_hashes, hash_spans
from tallywatt.llm.support.parcels import apply_by_target
from tallywatt.llm.support.scratch import Scratch
from tallywatt.llm.support.tasks import Columns, map_slices, with_results
from tallywatt.llm.support.texts import TextBuffer

LINE_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"

# With fewer bits, the false positive rate for unique lines would exceed one in seven.
_MIN_BITS_PER_LINE = 4

# Up to this rank, Spark applies the window group limit before the shuffle.
_MAX_RANK_LIMIT = 1000

# The key's fingerprint, plus the id and text hash of the first document that contains it.
_REPEATED_LINE_DTYPE = np.dtype(
    [("fingerprint", "S16"), ("id", np.int64), ("text_hash", np.int64)]
)


def drop_lines_by_broadcast(
    docs: DataFrame,
    total_lines: int,
    min_docs: int,
    min_length: int,
    keep_first: bool,
    broadcast_bytes: int,
) -> DataFrame | None:
    """Return the cleaned documents, or None if the filter, the repeated keys or ``min_docs`` exceed their limits."""
    bits_per_line = min(BITS_PER_LINE, 8 * broadcast_bytes // max(total_lines, 1))
    if bits_per_line < _MIN_BITS_PER_LINE or min_docs > _MAX_RANK_LIMIT:
        return None
    sc = docs.sparkSession.sparkContext
    filters = BloomFilterPair(total_lines, bits_per_line=bits_per_line)
    twice_seen = sc.broadcast(_build_twice_seen_filter(docs, filters))
    find_candidates = partial(_find_candidate_keys, filters, twice_seen)
    ddl = "key binary, id long, text_hash long"
    candidates = map_slices(
        docs.select(text(), *_identity_columns()), find_candidates, ddl, BLOCK_BYTES
    )
    with Scratch(docs.sparkSession) as scratch:
        confirmed = scratch.table(
            _confirm_repeated_keys(
                candidates.where(f"length(string(key)) >= {min_length}"), min_docs
            )
        )
        twice_seen.destroy()
        if confirmed.count() * _REPEATED_LINE_DTYPE.itemsize > broadcast_bytes:
            return None
        records = np.rec.fromarrays(
            [column.to_numpy() for column in confirmed.toArrow().columns],
            _REPEATED_LINE_DTYPE,
        )
    records.sort(order="fingerprint")
    repeats = sc.broadcast(
        [records[name].copy() for name in _REPEATED_LINE_DTYPE.names]
    )
    return with_results(
        docs,
        [text(), *_identity_columns()],
        partial(_remove_lines, keep_first, repeats),
        LINE_RESULT_SCHEMA,
    )


def _identity_columns() -> tuple[Column, Column]:
    """Return the columns that identify and order documents. Duplicate rows have the same values."""
    return doc_id_sort_key().alias("id"), xxhash64(text()).alias("text_hash")


def _build_twice_seen_filter(docs: DataFrame, filters: BloomFilterPair) -> np.ndarray:
    """Build the twice-seen filter as a packed bit array, merging its shards on the executors."""

    def count_cell_hits(column: pa.Array) -> list[Columns]:
        hit_cells = np.sort(
            np.concatenate(
                filters.cells_of(
                    TextBuffer.of(
                        normalize_lines(TextBuffer.of(column).lines())
                    ).hashes()
                )
            )
        )
        first_indices, hits = find_runs(hit_cells)
        shards, cells = np.divmod(hit_cells[first_indices], filters.shard_cells)
        starts, sizes = find_runs(shards)
        list_arrays = (
            pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), values)
            for values in (cells, np.minimum(hits, 2))
        )
        return [(shards[starts], *list_arrays)]

    def merge_shard(shard: int, partials: pa.Table) -> list[tuple[int, bytes]]:
        cells, hits = (partials[name].combine_chunks() for name in ("cells", "hits"))
        columns = cells.value_parent_indices(), cells.flatten(), hits.flatten()
        return [
            (
                shard,
                np.packbits(
                    filters.merge(*(column.to_numpy() for column in columns))
                ).tobytes(),
            )
        ]

    ddl = "target long, cells array<int>, hits array<byte>"
    partials = map_slices(docs.select(text()), count_cell_hits, ddl, BLOCK_BYTES)
    bits = np.zeros(
        (
            count_partitions(filters.cells, filters.shard_cells),
            filters.shard_cells // 8,
        ),
        np.uint8,
    )
    for shard, packed in apply_by_target(
        merge_shard, partials, ddl="shard long, bits binary"
    ).collect():
        bits[shard] = np.frombuffer(packed, np.uint8)
    return bits.ravel()[: count_partitions(filters.cells, 8)]


def _find_candidate_keys(
    filters: BloomFilterPair,
    twice_seen: Broadcast,
    column: pa.Array,
    *identity: pa.Array,
) -> list[Columns]:
    """Return one row per candidate key and document that contains it."""
    lines = TextBuffer.of(column).lines()
    keys = normalize_lines(lines).cast(pa.large_binary())
    probes = [
        twice_seen.value[cells >> 3] & 128 >> (cells & 7)
        for cells in filters.cells_of(TextBuffer.of(keys).hashes())
    ]
    candidate_indices = np.flatnonzero(np.all(probes, axis=0))
    doc_indices = sizes_to_segment_ids(lines.counts)[candidate_indices]
    names = ["key", "id", "text_hash"]
    candidates = pa.table(
        [
            keys.take(candidate_indices),
            *(array.take(doc_indices) for array in identity),
        ],
        names,
    )
    return [
        [
            array.combine_chunks()
            for array in candidates.group_by(names, use_threads=False)
            .aggregate([])
            .columns
        ]
    ]


def _confirm_repeated_keys(candidates: DataFrame, min_docs: int) -> DataFrame:
    """Return keys found in at least ``min_docs`` documents. Tasks shuffle only that many per key, even for hot keys."""
    doc_rank = dense_rank().over(Window.partitionBy("key").orderBy("id", "text_hash"))
    earliest_docs = candidates.withColumn("place", doc_rank).where(
        col("place") <= min_docs
    )
    first_doc_aggs = (min_by(name, "place").alias(name) for name in ("id", "text_hash"))
    keys = (
        earliest_docs.groupBy("key")
        .agg(*first_doc_aggs, F.max("place").alias("docs"))
        .where(col("docs") == min_docs)
    )
    ddl = "fingerprint binary, id long, text_hash long"
    return map_slices(
        keys.drop("docs"),
        lambda key, *first_doc: [(_compute_fingerprints(key).tolist(), *first_doc)],
        ddl,
    )


def _compute_fingerprints(keys: pa.Array) -> np.ndarray:
    texts = TextBuffer.of(keys)
    hash_halves = [
        hash_spans(texts.data, texts.offsets[:-1], texts.ends, seed) for seed in (1, 2)
    ]
    return (
        np.column_stack(hash_halves).view(_REPEATED_LINE_DTYPE["fingerprint"]).ravel()
    )


def _remove_lines(
    keep_first: bool,
    repeats: Broadcast,
    column: pa.Array,
    ids: pa.Array,
    hashes: pa.Array,
) -> Columns:
    (confirmed, first_ids, first_hashes), lines = (
        repeats.value,
        TextBuffer.of(column).lines(),
    )
    fingerprints = _compute_fingerprints(normalize_lines(lines))
    key_indices = confirmed.searchsorted(fingerprints)
    keep_mask = key_indices == confirmed.searchsorted(fingerprints, "right")
    if keep_first:
        repeated_indices = np.flatnonzero(~keep_mask)
        doc_indices = sizes_to_segment_ids(lines.counts)
        first_indices = repeated_indices[
            factorize(
                combine_hashes(
                    doc_indices[repeated_indices], key_indices[repeated_indices]
                )
            )[1]
        ]
        key_rows = key_indices[first_indices]
        doc_rows = doc_indices[first_indices]
        keep_mask[first_indices] = (first_ids[key_rows] == ids.to_numpy()[doc_rows]) & (
            first_hashes[key_rows] == hashes.to_numpy()[doc_rows]
        )
    kept_lines = lines.where(keep_mask)
    return kept_lines.joined("\n"), lines.counts, lines.counts - kept_lines.counts
