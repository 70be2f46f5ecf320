"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A corpus doesn't fit in one suffix array, so the work is sharded such that equal substrings land in the same shard:

1. Each *window* of the minimum length selects an *anchor*, a long substring chosen by content alone. Adjacent
   windows usually select the same anchor and together form an *excerpt*. Equal windows have equal anchors.
2. The distinct excerpts of an anchor that occurs more than once form a shard. Equal windows are adjacent in its
   suffix array, and a window is a duplicate if they represent at least two occurrences in the corpus.
3. Anchors with too many excerpts are resharded with longer anchors. The final anchor is the whole window, so
   shards stay small and no duplicate is missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    sort_array,
    struct,
)

from tallywatt.llm.suffix_array import build_suffix_arrays
from tallywatt.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from tallywatt.llm.support.columns import document_key, text, unique_column_name
from tallywatt.llm.support.hashing import (
    BYTE_MASKS,
    mix64,
    sliding_int64_view,
    sliding_reduce,
)
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.llm.support.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_slices,
    with_results,
)
from tallywatt.llm.support.texts import TextBuffer

_POSITION_BITS = (1 << 32) - 1
_EXCERPTS_SORTED_TOGETHER = 1024


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_excerpts: int = 32
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the maximal ``removed`` spans (start, end) and the ``kept`` bytes.

    A byte of a text's UTF-8 encoding is removed if it lies in a substring of ``length`` bytes that also starts
    elsewhere in the input, including in the same document. All occurrences are removed, overlapping occurrences
    count, and substrings never cross documents. ``kept`` is binary because a span may split a character.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows count as one
    document and all get its result; ids may be null or non-unique. Other columns are passed through, and empty input
    gives empty output. ``shard_excerpts`` limits the size of each suffix array and doesn't affect the result.
    """
    if length < 1:
        raise ValueError("A repeated string has one byte at least")
    texts = docs.select(
        text().cast("binary").alias("data"),
        document_key().alias("key"),
        lit(1).alias("copies"),
    )
    anchor_lengths = sorted({-(-length // 3), length - length // 25, length})
    with Scratch(docs.sparkSession) as scratch:
        spans = _repeated_spans(texts, length, anchor_lengths, shard_excerpts, scratch)
        spans = stored(
            spans.groupBy("key").agg(
                sort_array(collect_list(struct("start", "end"))).alias("spans")
            )
        )

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.withColumn(key_col, document_key()).join(
        spans.toDF(key_col, spans_col), key_col, "left"
    )
    ddl = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    return with_results(
        joined, [text().cast("binary"), col(spans_col)], _remove_spans, ddl
    ).drop(key_col, spans_col)


def _repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    shard_excerpts: int,
    scratch: Scratch,
) -> DataFrame:
    """Find runs of duplicate windows (key, start, end) in texts (data, key, copies), weighting rows by ``copies``."""
    anchor_length, *longer_lengths = anchor_lengths
    anchor_fn = partial(_anchor_windows, length, anchor_length)
    places = scratch.table(
        map_slices(
            texts,
            anchor_fn,
            "key binary, copies long, anchor long, start int, size int",
        )
    )
    # Materialise first: Spark can split a hot anchor's skewed join partition only if no aggregate shares that shuffle.
    repeated = scratch.table(
        places.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    candidates = places.join(repeated, "anchor", "left_semi").groupBy("key")
    candidates = candidates.agg(
        sort_array(collect_set(struct("start", "size", "anchor"))).alias("places")
    )
    candidates = (
        texts.join(scratch.table(candidates), "key")
        .dropDuplicates(["key"])
        .select("data", "key", "copies", "places")
    )
    scratch.release(places)
    excerpts = scratch.table(
        map_slices(
            candidates,
            _extract_excerpts,
            "key binary, copies long, anchor long, at int, data binary, digest binary",
        )
    )

    distinct = scratch.table(
        excerpts.groupBy("data", "digest", "anchor").agg(
            F.sum("copies").alias("copies")
        )
    )
    shard_sizes = scratch.table(
        distinct.groupBy("anchor").agg(F.count("*").alias("excerpts"))
    )
    is_oversized = (col("excerpts") > shard_excerpts) & lit(bool(longer_lengths))
    shards = distinct.join(shard_sizes.where(~is_oversized), "anchor").select(
        "anchor", "data", "digest", "copies", "excerpts"
    )
    search_fn = partial(_find_repeated_spans, length)
    ddl = "digest binary, start int, end int"
    # Batch shards of similar size together, since a batch takes as many steps as its largest shard.
    spans = scratch.table(
        map_groups(
            shards,
            "anchor",
            search_fn,
            ddl,
            _EXCERPTS_SORTED_TOGETHER,
            order_by=["excerpts"],
        )
    )
    if not shard_sizes.where(is_oversized).isEmpty():
        oversized = distinct.join(
            shard_sizes.where(is_oversized), "anchor", "left_semi"
        )
        oversized = scratch.table(
            oversized.selectExpr("data", "digest AS key", "copies")
        )
        scratch.release(distinct)
        spans = spans.union(
            scratch.table(
                _merge_excerpt_spans(
                    _repeated_spans(
                        oversized, length, longer_lengths, shard_excerpts, scratch
                    )
                )
            )
        )
    return excerpts.join(spans, "digest").selectExpr(
        "key", "at + start AS start", "at + end AS end"
    )


def _merge_excerpt_spans(spans: DataFrame) -> DataFrame:
    """Merge each excerpt's spans into one. An excerpt is shorter than two windows, so its spans always overlap."""
    return spans.groupBy("key").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _anchor_windows(
    length: int, anchor_length: int, data: pa.Array, keys: pa.Array, copies: pa.Array
) -> list[Columns]:
    """Anchor each window at its minimizer: the position whose next few bytes hash lowest, leftmost on ties."""
    texts = TextBuffer.of(data)
    scores = mix64(sliding_int64_view(texts.data) & BYTE_MASKS[min(anchor_length, 8)])
    scores &= ~_POSITION_BITS
    scores |= np.arange(len(scores))
    windows = concat_ranges(texts.offsets[:-1], np.maximum(texts.sizes - length + 1, 0))
    minimizers = sliding_reduce(scores, length - anchor_length + 1, np.minimum)[windows]
    run_starts, run_lengths = find_runs(minimizers)

    raw_bytes = texts.data.tobytes()
    positions = (minimizers[run_starts] & _POSITION_BITS).tolist()
    anchors = np.array(
        [
            xxhash.xxh3_64_intdigest(raw_bytes[pos : pos + anchor_length])
            for pos in positions
        ],
        np.uint64,
    )
    text_ids = texts.offsets.searchsorted(windows[run_starts], "right") - 1
    starts = windows[run_starts] - texts.offsets[text_ids]
    return [
        (
            keys.take(text_ids),
            copies.take(text_ids),
            anchors.view(np.int64),
            starts,
            run_lengths + length - 1,
        )
    ]


def _extract_excerpts(
    data: pa.Array, keys: pa.Array, copies: pa.Array, places: pa.ListArray
) -> Iterator[Columns]:
    texts = data.to_pylist()
    text_ids = sizes_to_segment_ids(places.value_lengths().to_numpy())
    starts, sizes, anchors = (field.to_numpy() for field in places.flatten().flatten())
    for offset, count in slice_by_size(sizes, 8 * SLICE_BYTES):
        chunk = slice(offset, offset + count)
        bounds = zip(
            text_ids[chunk].tolist(),
            starts[chunk].tolist(),
            sizes[chunk].tolist(),
            strict=True,
        )
        excerpts = [
            texts[text_id][start : start + size] for text_id, start, size in bounds
        ]
        digests = [xxhash.xxh3_128_digest(excerpt) for excerpt in excerpts]
        yield keys.take(text_ids[chunk]), copies.take(text_ids[chunk]), anchors[
            chunk
        ], starts[chunk], excerpts, digests


def _find_repeated_spans(
    length: int,
    anchors: pa.Array,
    data: pa.Array,
    digests: pa.Array,
    copies: pa.Array,
    _: pa.Array,
) -> Columns:
    """Find duplicate windows by sorting each shard's suffixes and comparing adjacent full-length windows.

    An excerpt's duplicate windows all overlap, so they form a single span.
    """
    texts = TextBuffer.of(data)
    text_ids = sizes_to_segment_ids(texts.sizes + 1)
    shard_sizes = np.add.reduceat(texts.sizes + 1, find_runs(anchors.to_numpy())[0])
    suffixes = build_suffix_arrays(texts.data, shard_sizes)
    windows = suffixes[suffixes + length < texts.offsets[text_ids[suffixes] + 1]]

    contents = sliding_window_view(texts.data, length)[windows]
    content_ids = np.append(0, (contents[1:] != contents[:-1]).any(axis=1).cumsum())
    occurrences = np.bincount(content_ids, copies.to_numpy()[text_ids[windows]])
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[windows] = occurrences[content_ids] > 1

    repeated = np.flatnonzero(is_repeated)
    run_starts, run_lengths = find_runs(text_ids[repeated])
    starts = repeated[run_starts]
    last_starts = repeated[run_starts + run_lengths - 1]
    text_offsets = texts.offsets[text_ids[starts]]
    return (
        digests.take(text_ids[starts]),
        starts - text_offsets,
        last_starts - text_offsets + length,
    )


def _remove_spans(data: pa.Array, spans: pa.ListArray) -> Columns:
    """Merge each text's sorted spans where they overlap or are adjacent, and keep the bytes outside them."""
    texts = TextBuffer.of(data)
    text_ids = sizes_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        bound.to_numpy() + texts.offsets[text_ids]
        for bound in spans.flatten().flatten()
    )
    run_starts = np.flatnonzero(
        starts > np.append(-1, np.maximum.accumulate(ends))[:-1]
    )
    removed = texts.spans(starts[run_starts], np.maximum.reduceat(ends, run_starts))
    kept = texts.spans(
        np.sort(np.append(texts.offsets[:-1], removed.ends)),
        np.sort(np.append(removed.starts, texts.ends)),
    )

    text_offsets = texts.offsets[text_ids[run_starts]]
    bounds = pa.StructArray.from_arrays(
        [removed.starts - text_offsets, removed.ends - text_offsets], ["start", "end"]
    )
    n_removed = np.diff(
        sizes_to_offsets(removed.ends - removed.starts)[
            sizes_to_offsets(removed.counts)
        ]
    )
    return (
        texts.sizes,
        n_removed,
        pa.LargeListArray.from_arrays(sizes_to_offsets(removed.counts), bounds),
        kept.joined(""),
    )
