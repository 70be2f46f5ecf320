"""Texts encoded as word ids, and n-gram tables sharded by a hash of the whole n-gram.

Frequent words and phrases don't skew the shards, and a block sends one lookup per distinct n-gram, however often it
occurs. Frequent words get small ids, which keeps tables and shuffles compact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import iadd

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tallywatt.llm.support.arrays import (
    factorize,
    sizes_to_offsets,
    concat_ranges,
    representative_indices,
    lookup_indices_prefiltered,
    find_runs,
    slice_by_size,
)
from tallywatt.llm.support.columns import text
from tallywatt.llm.support.hashing import minhash_multipliers
from tallywatt.llm.support.parcels import (
    Parcel,
    ShuffleRouter,
    apply_by_target,
    unpack_without_origins,
    map_messages,
    unpack_leading_columns,
    pack_columns,
    unpack_with_origins,
)
from tallywatt.llm.support.tasks import SLICE_BYTES, Columns, map_slices
from tallywatt.llm.support.texts import TextBuffer

# Sentinel hashes for the start and end markers of each text. No word hashes to them, barring a 64-bit collision.
_START, _END = 0, 1

# Initial size of the hash table for a block's words. It fits in the CPU cache and grows as needed.
_EXPECTED_DISTINCT_WORDS = 1 << 18

_BLOCK_FIELDS = "origin long, payload binary, documents long, tokens long"
WORD_BLOCK_SCHEMA = f"{_BLOCK_FIELDS}, target long"


def build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block of texts, with ``documents`` and ``tokens`` counts. Materialize the result before use.

    Words have A-Z lowercased. The payload dictionary-encodes them with block-local ids and stores the hash for each id.
    """
    blocks = map_slices(
        docs.select(text(), col("doc_id").cast("long")),
        _encode_words,
        _BLOCK_FIELDS,
        block_bytes,
    )
    return blocks.withColumn("target", monotonically_increasing_id())


def _encode_words(texts: pa.Array, ids: pa.Array) -> list[Columns]:
    slices = (
        texts.slice(*span)
        for span in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    )
    hashes, sizes = map(
        np.concatenate, zip(*map(_hash_words_with_markers, slices), strict=True)
    )
    local_ids, first_indices = factorize(hashes)
    has_id = ids.is_valid().cast(pa.int64()).to_numpy()
    payload = pack_columns(
        hashes[first_indices], local_ids, sizes, ids.fill_null(0).to_numpy(), has_id
    )
    return [([0], [payload], [len(ids)], [len(hashes) - len(ids)])]


def _hash_words_with_markers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer.of(texts).lowered().words()
    offsets = sizes_to_offsets(words.counts + 2)
    hashes = np.full(offsets[-1], _END)
    hashes[offsets[:-1]] = _START
    hashes[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    return hashes, words.counts + 2


@dataclass(frozen=True)
class EncodedTexts:
    """A block's texts as word ids, each text wrapped in start and end markers. Id 0 means out of vocabulary."""

    words: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    has_id: np.ndarray

    def ends(self, order: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of this order ends."""
        is_end = np.ones(len(self.words), bool)
        is_end[
            concat_ranges(
                sizes_to_offsets(self.sizes)[:-1], np.minimum(self.sizes, order - 1)
            )
        ] = False
        return is_end

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the n-grams of this order, with one column per word position."""
        is_end = self.ends(order)
        return [
            self.words[: -lag or None][is_end[lag:]] for lag in reversed(range(order))
        ]


def hash_ngrams(ngrams: Sequence[np.ndarray], family: int = 0) -> np.ndarray:
    """Compute a multilinear hash that identifies n-grams within a task. The two hash families are independent."""
    multipliers = minhash_multipliers(2 * len(ngrams))[family::2]
    return reduce(
        iadd,
        (
            column * multiplier
            for column, multiplier in zip(ngrams, multipliers, strict=True)
        ),
    )


def sum_counts_by_ngram(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct n-gram. All counts must be positive."""
    sums = np.bincount(representative_indices(hash_ngrams(ngrams)), counts)
    indices = np.flatnonzero(sums > 0)
    return indices, sums[indices].astype(np.int64)


class ShardedNgrams:
    """Distinct n-grams ordered by shard, and their ``counts``, both computed with a single sort.

    The sort key packs the high bits of the hash with the position in the low bits. If two hashes share their high
    bits, an n-gram may be listed twice, which affects neither sums nor lookup results.
    """

    def __init__(self, ngrams: Sequence[np.ndarray], shards: "Shards") -> None:
        keys = hash_ngrams(ngrams, family=1)
        position_mask = (1 << len(ngrams[0]).bit_length()) - 1
        self._order = keys & ~position_mask | np.arange(len(keys))
        self._order.sort()
        self._order &= position_mask
        keys = keys.take(self._order)
        self._firsts, self.counts = find_runs(keys)
        self._grams = ngrams
        self._keys = keys
        self._shards = shards

    def numbers(self) -> np.ndarray:
        """Return the index of each input n-gram among the distinct n-grams."""
        inverse = np.empty(len(self._order), np.int32)
        inverse[self._order] = np.arange(len(self.counts), dtype=np.int32).repeat(
            self.counts
        )
        return inverse

    def parcels(self, origin: int, *values: np.ndarray) -> Iterator[Parcel]:
        """Partition the distinct n-grams and their ``values`` columns into messages for their shards."""
        shard_ids = self._shards.of_keys(
            self._keys.take(self._firsts), len(self._grams)
        )
        first_indices = self._order.take(self._firsts)
        return self._shards.route.deal(
            shard_ids,
            origin,
            *(column.take(first_indices) for column in self._grams),
            *values,
        )


class ShardedUnigrams(ShardedNgrams):
    """Sharded unigrams. Words repeat so often that it is faster to deduplicate them by hashing before the sort."""

    def __init__(self, words: np.ndarray, shards: "Shards") -> None:
        self._places, distinct_words = pd.factorize(
            words, size_hint=_EXPECTED_DISTINCT_WORDS
        )
        super().__init__([distinct_words], shards)
        self.counts = np.bincount(self._places).take(self._order)

    def numbers(self) -> np.ndarray:
        inverse = np.empty(len(self._order), np.int32)
        inverse[self._order] = np.arange(len(inverse), dtype=np.int32)
        return inverse.take(self._places)


class Shards:
    """Assigns ``count`` shards to each n-gram order. Shard ids run across orders, so orders can share a shuffle."""

    def __init__(self, count: int) -> None:
        self.count = count
        self.route = ShuffleRouter(count)

    def dealt(self, ngrams: Sequence[np.ndarray]) -> ShardedNgrams:
        return (
            ShardedUnigrams(*ngrams, self)
            if len(ngrams) == 1
            else ShardedNgrams(ngrams, self)
        )

    def of_keys(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Range-partition ``family=1`` hashes into shards, so shard ids increase with the hash."""
        return (((keys >> 32) + 2**31) * self.count >> 32) + (order - 1) * self.count

    def holding(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return self.of_keys(hash_ngrams(ngrams, family=1), len(ngrams))

    def order_of(self, shard: int) -> int:
        return shard // self.count + 1

    def ask(self, origin: int, ngrams: Sequence[np.ndarray]) -> Iterator[Parcel]:
        """Build lookup requests for the distinct n-grams."""
        return self.dealt(ngrams).parcels(origin)

    def answers(
        self,
        tables: DataFrame,
        requests: DataFrame,
        num_requesters: int,
        num_values: int,
    ) -> DataFrame:
        """Look up each requested n-gram and send back its first ``num_values`` values, or zeros if it is missing."""
        response_router = ShuffleRouter(num_requesters)
        return response_router.carry(
            apply_by_target(
                partial(self._answer, response_router, num_values),
                tables,
                self.route.carry(requests),
            )
        )

    def read(
        self, ngrams: Sequence[np.ndarray], responses: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's row index, then the value columns, from responses read with ``unpack_with_origins``."""
        shard_ids, *values = responses
        order_slice = slice(
            *shard_ids.searchsorted(
                [(len(ngrams) - 1) * self.count, len(ngrams) * self.count]
            )
        )
        return self.dealt(ngrams).numbers(), *(column[order_slice] for column in values)

    def _answer(
        self,
        response_router: ShuffleRouter,
        num_values: int,
        shard: int,
        table: pa.Table,
        requests: pa.Table,
    ) -> Iterator[Parcel]:
        if len(requests):
            order = self.order_of(shard)
            (requesters, *requested_ngrams), columns = unpack_with_origins(
                requests, order
            ), unpack_leading_columns(table, order + num_values)
            row_indices = lookup_indices_prefiltered(
                hash_ngrams(requested_ngrams), hash_ngrams(columns[:order])
            )
            values = [
                (
                    column.take(row_indices)
                    if len(column)
                    else np.empty(len(row_indices), np.int64)
                )
                for column in columns[order:]
            ]
            missing_indices = np.flatnonzero(row_indices < 0)
            for value_column in values:
                value_column[missing_indices] = 0
            yield from response_router.deal(requesters, shard, *values)

    def vocabulary(self, blocks: DataFrame) -> DataFrame:
        """Build a lookup table from word hash to word id. Each shard assigns its own ids by descending frequency."""

        def count_words(block_id: int, rows: pa.Table) -> Iterator[Parcel]:
            hashes, local_ids = unpack_leading_columns(rows, 2)
            sharded_words = self.dealt([hashes])
            return sharded_words.parcels(
                block_id, np.bincount(sharded_words.numbers()[local_ids])
            )

        def assign_word_ids(shard: int, messages: pa.Table) -> list[Parcel]:
            hashes, counts = unpack_without_origins(messages, 2)
            distinct_indices, counts = sum_counts_by_ngram([hashes], counts)
            ranked_hashes = hashes[distinct_indices[np.argsort(-counts, kind="stable")]]
            return [
                (
                    shard,
                    shard,
                    pack_columns(
                        ranked_hashes,
                        np.arange(len(ranked_hashes)) * self.count + shard + 1,
                    ),
                )
            ]

        return apply_by_target(
            assign_word_ids, self.route.carry(map_messages(count_words, blocks))
        )

    def numbered(self, blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Encode word blocks with vocabulary ids, returning messages that hold :class:`EncodedTexts`."""

        def encode_block(
            block_id: int, rows: pa.Table, responses: pa.Table
        ) -> list[Parcel]:
            hashes, local_ids, *doc_columns = unpack_leading_columns(rows, 5)
            row_indices, word_ids = self.read(
                [hashes], unpack_with_origins(responses, 1)
            )
            return [
                (
                    block_id,
                    block_id,
                    pack_columns(word_ids[row_indices][local_ids], *doc_columns),
                )
            ]

        requests = map_messages(
            lambda block_id, rows: self.ask(block_id, unpack_leading_columns(rows, 1)),
            blocks,
        )
        return apply_by_target(
            encode_block, blocks, self.answers(vocabulary, requests, blocks.count(), 1)
        )
