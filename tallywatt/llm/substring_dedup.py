"""Deduplicate passages across the corpus, keeping the first occurrence of each.

Each block counts its word windows in a count-min sketch. The merged sketch never underestimates, so a window with a
count of one is unique, as most are. A second pass groups the remaining candidates by a 128-bit fingerprint.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tallywatt.llm.support.arrays import (
    factorize,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tallywatt.llm.support.blocks import (
    BLOCK_BYTES,
    ROW_BYTES,
    DocumentBlock,
    BlockPartitioner,
)
from tallywatt.llm.support.columns import text, total
from tallywatt.llm.support.hashing import combine_hashes, sliding_reduce
from tallywatt.llm.support.parcels import (
    Parcel,
    ShuffleRouter,
    apply_by_target,
    unpack_without_origins,
    unpack_with_origins,
)
from tallywatt.llm.support.sketches import DuplicateSketch
from tallywatt.llm.support.tasks import Columns
from tallywatt.llm.support.texts import Spans

# These settings give a false positive rate of about 5% for unique windows.
_SKETCH_DEPTH = 2
_COUNTERS_PER_WINDOW = 4

_AVG_WORD_BYTES = 6


class CountMinSketch(DuplicateSketch):
    """Count-min sketch stored as a flat, row-major array. A window's estimated count is the minimum of its counters."""

    @property
    def cells(self) -> int:
        return _SKETCH_DEPTH * _COUNTERS_PER_WINDOW * max(self.expected, 1)

    def cells_of(self, hashes: np.ndarray) -> list[np.ndarray]:
        width = self.cells // _SKETCH_DEPTH
        return [
            row * width + combine_hashes(hashes, row) % width
            for row in range(_SKETCH_DEPTH)
        ]

    def merge(
        self, blocks: np.ndarray, cells: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        counters = np.zeros(self.shard_cells, np.uint32)
        np.add.at(counters, cells, hits.astype(np.uint32))
        return counters > 1


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with its retained words, joined by spaces, and add ``n_words`` (input count) and ``n_removed``.

    A word is removed if it falls within a run of ``window`` consecutive words that also occurs earlier, either in a
    document with a smaller id or at an earlier position in the same document. Matching uses the original input, with
    no normalization. Null and empty texts have no words, and texts shorter than the window keep all their words. Null
    ids sort last, and ties between different texts with the same id are broken deterministically. Duplicate rows count
    as one document and all get the same result. Other columns are passed through, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has one word at least")
    total_bytes = total(docs, octet_length(text()) + ROW_BYTES)
    blocks = BlockPartitioner(docs, total_bytes, block_bytes)
    sketch = CountMinSketch(total_bytes // _AVG_WORD_BYTES)

    estimates = sketch.build(
        blocks, lambda block: _window_hashes(block.texts.words(), window)
    )
    route = ShuffleRouter(blocks.count)
    candidates = route.carry(
        blocks.visit(
            partial(_route_candidate_windows, sketch, window, route, blocks.count),
            estimates,
        )
    )
    duplicates = route.carry(
        apply_by_target(partial(_find_duplicate_windows, route), candidates)
    )
    return blocks.with_results(
        partial(_remove_windows, window),
        duplicates,
        "text string, n_words long, n_removed long",
    )


def _window_starts(words: Spans, window: int) -> np.ndarray:
    return concat_ranges(
        sizes_to_offsets(words.counts)[:-1], np.maximum(words.counts - window + 1, 0)
    )


def _window_hashes(words: Spans, window: int, seed: int = 0) -> np.ndarray:
    return sliding_reduce(words.hashes(seed), window, combine_hashes)[
        _window_starts(words, window)
    ]


def _is_first_occurrence(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each fingerprint, given its high and low 64 bits."""
    is_first = np.zeros(len(high), bool)
    is_first[factorize(factorize(high)[0] * len(low) + factorize(low)[0])[1]] = True
    return is_first


def _route_candidate_windows(
    sketch: CountMinSketch,
    window: int,
    route: ShuffleRouter,
    groups: int,
    block: DocumentBlock,
    estimates: pa.Table,
) -> Iterator[Parcel]:
    """Route the block's first occurrence of each candidate window to a group, partitioning by fingerprint.

    Later occurrences within the block are known duplicates, so they go to a negative target unique to the block.
    """
    words = block.texts.words()
    high = _window_hashes(words, window)
    is_candidate = sketch.suspects(high, estimates)
    high = high[is_candidate]
    low = _window_hashes(words, window, seed=1)[is_candidate]
    starts = _window_starts(words, window)[is_candidate]
    is_first = _is_first_occurrence(high, low)
    doc_ids = block.ids[sizes_to_segment_ids(words.counts)[starts[is_first]]]
    yield from route.deal(
        high[is_first] % groups,
        block.number,
        high[is_first],
        low[is_first],
        doc_ids,
        starts[is_first],
    )
    yield from route.deal(
        np.full((~is_first).sum(), ~block.number), block.number, starts[~is_first]
    )


def _find_duplicate_windows(
    route: ShuffleRouter, group: int, parcels: pa.Table
) -> Iterator[Parcel]:
    """Route the start positions of duplicate windows (all but the first occurrence) back to their source blocks."""
    if group < 0:
        block_ids, starts = unpack_with_origins(parcels, 1)
        return route.deal(block_ids, group, starts)
    block_ids, high, low, doc_ids, starts = unpack_with_origins(parcels, 4)
    order = doc_ids.argsort(kind="stable")
    is_duplicate = np.empty(len(doc_ids), bool)
    is_duplicate[order] = ~_is_first_occurrence(high[order], low[order])
    return route.deal(block_ids[is_duplicate], group, starts[is_duplicate])


def _remove_windows(window: int, block: DocumentBlock, later: pa.Table) -> Columns:
    words, (starts,) = block.texts.words(), unpack_without_origins(later, 1)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    retained_words = words.where(coverage_deltas[:-1].cumsum() == 0)
    return (
        retained_words.joined(" "),
        words.counts,
        words.counts - retained_words.counts,
    )
