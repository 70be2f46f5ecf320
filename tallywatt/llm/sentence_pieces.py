"""Encode texts to SentencePiece token ids and decode them back.

Each task splits its texts into words and sorts the distinct words, which amounts to a depth-first traversal of their
trie. The Viterbi lattice for a prefix is computed once and reused for all words with that prefix. No shuffle is needed.

In a unigram model, a path's score is the sum of its piece scores. In a byte-pair encoding (BPE) model, scores are merge
priorities, and a path is the model's encoding if and only if every pair of adjacent pieces, re-encoded in isolation,
yields the same two pieces. Allowing only those transitions leaves one path per prefix, so the same search returns the
same ids as applying the merges.
"""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywatt.llm.support.arrays import sizes_to_offsets, slice_by_size
from tallywatt.llm.support.tasks import SLICE_BYTES, Columns, with_results
from tallywatt.llm.support.texts import Spans, TextBuffer

# Represents a space in SentencePiece model files.
WORD_BOUNDARY_MARKER = "▁"

# Bytes of text per trie. Larger batches share more words and prefixes.
_TRIE_BYTES = 8 << 20
_TRANSITION_CACHE_SIZE = 1 << 17
_UNKNOWN_PENALTY = 10

# Decodes each invalid UTF-8 byte to a lone surrogate, which never occurs in a piece.
_UTF8_ERROR_HANDLER = "surrogateescape"


@dataclass(frozen=True)
class Tokenizer:
    """``pieces`` maps each piece (with plain spaces) to its id and score. ``byte_ids`` are the byte-fallback ids."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: Sequence[int]
    by_merges: bool

    @classmethod
    def load(cls, path: str | os.PathLike) -> Self:
        """Load a model file. The model must use byte fallback, a dummy prefix and identity normalization."""
        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        probe = " Ａﬁ  É\t"
        if not all(map(model.is_byte, byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", WORD_BOUNDARY_MARKER):
            raise ValueError("Only models that can restore every text are supported")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            token
            for token in range(len(model))
            if not any(check(token) for check in special_checks)
        )
        pieces = {
            model.id_to_piece(token).replace(WORD_BOUNDARY_MARKER, " "): (
                token,
                model.get_score(token),
            )
            for token in normal_ids
        }
        # Detect BPE models: merge priorities are integers, whereas unigram log probabilities are never all integers.
        return cls(
            pieces, byte_ids, all(score.is_integer() for _, score in pieces.values())
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add ``token_ids`` and, if ``verify`` is set, a ``round_trip`` flag for whether they decode to the text.

        Null and empty texts have no tokens. Byte fallback is used for invalid UTF-8 and for literal word boundary
        markers, which would otherwise decode as spaces. Ties between paths are broken by the longer last piece.
        Only ``text`` is read, so duplicate rows get the same ids. Other columns are passed through.
        """

        def encode_batch(texts: pa.Array) -> Columns:
            ids = self._encode(texts)
            return (
                [ids, pc.equal(self._decode(ids), texts.fill_null(b""))]
                if verify
                else [ids]
            )

        result_schema = "token_ids array<int>" + ", round_trip boolean" * verify
        return with_results(
            docs, [col("text").cast("binary")], encode_batch, result_schema, _TRIE_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column.

        A null or empty list decodes to an empty string. Null, special and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD. Other columns are passed through.
        """

        def decode_batch(ids: pa.ListArray) -> Columns:
            return [
                [
                    content.decode(errors="replace")
                    for content in self._decode(ids).to_pylist()
                ]
            ]

        return with_results(
            encoded, [col("token_ids").cast("array<long>")], decode_batch, "text string"
        )

    def _encode(self, column: pa.Array) -> pa.ListArray:
        texts = TextBuffer.of(
            pc.if_else(
                pc.equal(column, b""),
                b"",
                pc.binary_join_element_wise(b"", column, b" "),
            )
        )
        words = self._words(texts)
        dict_encoded = words.strings().dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary)
        word_bytes = (
            dict_encoded.dictionary.take(order).cast(pa.large_binary()).to_pylist()
        )
        distinct_words = [
            word.decode(errors=_UTF8_ERROR_HANDLER) for word in word_bytes
        ]
        paths = pa.array(self._best_paths(distinct_words), pa.list_(pa.int32()))
        tokens = paths.take(pc.sort_indices(order)).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(sizes_to_offsets(words.counts)), tokens.values
        )

    def _words(self, texts: TextBuffer) -> Spans:
        """Split at boundaries no piece can span: before a word marker, and usually around punctuation and newlines."""
        is_boundary = np.ones(len(texts.data), bool)
        is_boundary[1:] = self._never_joined.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets[:-1]] = is_boundary[texts.ends] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.delete(
            np.arange(len(boundaries)), boundaries.searchsorted(texts.ends)
        )
        return texts.spans(boundaries[start_indices], boundaries[start_indices + 1])

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            can_split[first, second] = False
        return can_split.ravel()

    def _best_paths(self, sorted_words: list[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. ``lattice[n]`` holds the score and last piece of the best path to depth n."""
        lattice, prev_word = [(0.0, "")], ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                prefix_len += 1
            del lattice[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                lattice.append(self._best_step(lattice, word, end))
            yield self._trace_back(lattice)
            prev_word = word

    def _best_step(
        self, lattice: list[tuple[float, str]], word: str, end: int
    ) -> tuple[float, str]:
        suffix_scores, candidates = self._endings, []
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            score = suffix_scores.get(
                piece, None if candidates else self._unknown_score
            )
            if score is None:
                break
            if score > -math.inf:
                candidates.append((lattice[start][0] + score, end - start, piece))
        if not self.by_merges:
            return max(candidates)[::2]
        # Exactly one candidate is a valid BPE transition, usually the longest.
        while len(candidates) > 1 and not self._may_follow(
            lattice[end - candidates[-1][1]][1], candidates[-1][2]
        ):
            candidates.pop()
        return candidates[-1][::2]

    def _trace_back(self, lattice: list[tuple[float, str]]) -> list[int]:
        ids, depth = [], len(lattice) - 1
        while depth:
            piece = lattice[depth][1]
            if piece in self.pieces:
                ids.append(self.pieces[piece][0])
            else:
                ids += (
                    self.byte_ids[value]
                    for value in reversed(piece.encode(errors=_UTF8_ERROR_HANDLER))
                )
            depth -= len(piece)
        return ids[::-1]

    @cached_property
    def _unknown_score(self) -> float:
        return (
            min((score for _, score in self.pieces.values()), default=0)
            - _UNKNOWN_PENALTY
        )

    @cached_property
    def _endings(self) -> dict[str, float]:
        """Scores of piece suffixes (-inf unless itself a piece). The backward search stops at the first lookup miss."""
        suffixes = {
            piece[start:]: -math.inf
            for piece in self.pieces
            for start in range(1, len(piece) - 1)
        }
        return suffixes | {piece: score for piece, (_, score) in self.pieces.items()}

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return lru_cache(_TRANSITION_CACHE_SIZE)(self._survive_merging)

    def _survive_merging(self, prev_piece: str, piece: str) -> bool:
        parts = list(prev_piece + piece)
        get_priority = self._endings.get
        scores = [
            get_priority(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        while (best_score := max(scores, default=-math.inf)) > -math.inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_priority(parts[i - 1] + parts[i], -math.inf)
            if i < len(scores):
                scores[i] = get_priority(parts[i] + parts[i + 1], -math.inf)
        return parts == ([prev_piece, piece] if prev_piece else [piece])

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for null and out-of-range ids."""
        surfaces = {token: piece.encode() for piece, (token, _) in self.pieces.items()}
        surfaces |= {token: bytes([value]) for value, token in enumerate(self.byte_ids)}
        return pa.array(
            [surfaces.get(token, b"") for token in range(max(surfaces) + 2)]
        )

    def _decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        empty_id = len(self._surfaces) - 1
        texts = []
        for start, length in slice_by_size(counts, SLICE_BYTES):
            tokens = ids.slice(start, length).flatten().fill_null(empty_id).to_numpy()
            surfaces = self._surfaces.take(
                np.where((tokens < 0) | (tokens > empty_id), empty_id, tokens)
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(counts[start : start + length]), surfaces
                ),
                b"",
            )
            texts += (content.removeprefix(b" ") for content in joined.to_pylist())
        return pa.array(texts, pa.binary())
