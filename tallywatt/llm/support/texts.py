"""Vectorized tokenization and shingling over a batch of texts stored in a single UTF-8 byte buffer."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatt.llm.support.arrays import (
    factorize,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tallywatt.llm.support.hashing import combine_hashes, sliding_reduce, hash_spans

WHITE_SPACE = " \t\n\v\f\r"
SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a batch of texts. ``counts`` holds the number of spans per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, seed)

    def where(self, mask: np.ndarray) -> Self:
        counts = np.diff(sizes_to_offsets(mask)[sizes_to_offsets(self.counts)])
        return replace(
            self, starts=self.starts[mask], ends=self.ends[mask], counts=counts
        )

    def strings(self) -> pa.LargeStringArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def joined(self, separator: str) -> pa.LargeStringArray:
        """Join each text's spans with ``separator``, returning one string per text."""
        spans_per_text = pa.LargeListArray.from_arrays(
            sizes_to_offsets(self.counts), self.strings()
        )
        return pc.binary_join(spans_per_text, pa.scalar(separator, pa.large_string()))


@dataclass(frozen=True)
class Shingles:
    """Hashes of word n-grams, concatenated in text order. ``counts`` holds the number of shingles per text."""

    hashes: np.ndarray
    counts: np.ndarray

    def distinct(self) -> Self:
        text_ids = sizes_to_segment_ids(self.counts)
        first_idx = factorize(combine_hashes(text_ids, self.hashes))[1]
        return replace(
            self,
            hashes=self.hashes[first_idx],
            counts=np.bincount(text_ids[first_idx], minlength=len(self.counts)),
        )

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, sizes_to_offsets(self.counts)[1:])[:-1]


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, each terminated by an extra line feed so that no word or line crosses a text boundary."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a buffer from a string or binary column. Nulls are treated as empty texts."""
        binary_type = pa.large_binary()
        column = (
            pa.chunked_array(column.cast(binary_type)).combine_chunks().fill_null(b"")
        )
        terminated = pc.binary_join_element_wise(
            column, pa.scalar(b"", binary_type), pa.scalar(b"\n", binary_type)
        )
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[: offsets[-1]],
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:] - 1

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return replace(
            self, data=self.data | (self.data - ord("A") < 26).view(np.uint8) << 5
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.offsets[:-1], self.ends)

    def words(self) -> Spans:
        """Split each text into words on ASCII whitespace."""
        in_word = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Split each text on line feeds. An empty text yields one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            self.data, starts, ends, np.diff(starts.searchsorted(self.offsets))
        )


def shingles(words: Spans, width: int) -> Shingles:
    """Hash each window of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
    padded_offsets = sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return Shingles(
        sliding_reduce(padded, width, combine_hashes)[
            concat_ranges(padded_offsets[:-1], counts)
        ],
        counts,
    )


def shingle_sets(column: pa.Array, width: int) -> Shingles:
    """Return the distinct shingles of each text after lowercasing ASCII letters."""
    return shingles(TextBuffer.of(column).lowered().words(), width).distinct()
