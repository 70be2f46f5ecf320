"""Score texts with a Katz backoff n-gram language model (Katz, 1987).

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's count. An unseen
n-gram backs off to the next lower order, scaled by a weight that makes the context's probabilities sum to exactly
one. At the unigram level, the discounted probability mass is assigned to the unknown word.

The model consists of a vocabulary and one sharded table per order, holding each n-gram's count and its backoff
parameters as a context. Neither is broadcast or collected: text blocks send lookup requests to the shards for the
n-grams they contain. The tables are bucketed, so only the requests and responses are shuffled.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from tallywatt.llm.ngram_tables import (
    WORD_BLOCK_SCHEMA,
    EncodedTexts,
    Shards,
    hash_ngrams,
    sum_counts_by_ngram,
    build_word_blocks,
)
from tallywatt.llm.support.arrays import sizes_to_offsets, lookup_indices
from tallywatt.llm.support.buckets import BucketedTable
from tallywatt.llm.support.columns import count_partitions
from tallywatt.llm.support.parcels import (
    PARCELS,
    Parcel,
    apply_by_target,
    unpack_without_origins,
    map_messages,
    unpack_leading_columns,
    pack_columns,
    unpack_with_origins,
)
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.session import new_scratch_path

BLOCK_BYTES = 5 << 20
SHARD_TOKENS = 1_000_000

# Each task reads one bucket. This many shards of each order per bucket amortizes the task startup overhead.
_SHARDS_PER_BUCKET = 5

# Counts above this threshold are not discounted.
_MAX_DISCOUNTED_COUNT = 5

# Compute each order's backoff weights in up to this many sequential passes to reduce peak shuffle storage.
_BACKOFF_PASSES = 2
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class _NgramEntries(NamedTuple):
    """N-gram lookup results: value columns (all 0 for a missing n-gram) and each n-gram's row index into them.

    If none of a context's continuations is discounted, a pseudocount of one (``spare``) is added to its count so that
    no word has zero probability. ``log_backoffs`` dominates the response size and is omitted if backoff cannot occur.
    """

    rows: np.ndarray
    counts: np.ndarray
    spare: np.ndarray
    log_backoffs: np.ndarray = np.empty(0, np.int64)

    def seen(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.counts.take(self.rows[positions])

    def total(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        return (self.counts + self.spare).take(self.rows[positions])

    def log_backoff(self, positions: np.ndarray) -> np.ndarray:
        return self.log_backoffs.view(float).take(self.rows[positions])


_NUM_TABLE_COLUMNS = len(_NgramEntries._fields) - 1
_NUM_COUNT_COLUMNS = _NUM_TABLE_COLUMNS - 1

type _Following = Callable[[int, pa.Table], list[np.ndarray]]


@dataclass(frozen=True)
class ModelStatistics:
    """Summary statistics for a model. ``tallies[order - 1][r]`` is the number of n-grams seen r times.

    The defaults provide backward compatibility with models saved without those fields.
    """

    shards: int
    tokens: int
    tallies: list[list[int]]
    has_every_gram: bool = False
    shards_a_bucket: int = 2

    @property
    def order(self) -> int:
        return len(self.tallies)

    @property
    def distinct_tokens(self) -> int:
        return sum(self.tallies[0])

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Apply Katz's Good-Turing discounting, leaving counts without a valid discount ratio unchanged."""
        counts_of_counts = np.array(self.tallies[order - 1], float)
        low_counts = np.arange(1, _MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (
                (_MAX_DISCOUNTED_COUNT + 1)
                * counts_of_counts[_MAX_DISCOUNTED_COUNT + 1]
                / counts_of_counts[1]
            )
            ratios = (
                (low_counts + 1)
                * counts_of_counts[low_counts + 1]
                / (low_counts * counts_of_counts[low_counts])
                - correction
            ) / (1 - correction)
        ratios = np.where((ratios > 0) & (ratios <= 1) & (correction < 1), ratios, 1)
        return (
            counts
            * np.array([1, *ratios, 1])[np.minimum(counts, _MAX_DISCOUNTED_COUNT + 1)]
        )

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. A count of 0 denotes the unknown word."""
        low_counts = np.arange(_MAX_DISCOUNTED_COUNT + 1)
        unknown_mass = (low_counts - self.discounted(1, low_counts)) @ self.tallies[0][
            : len(low_counts)
        ]
        pseudocount = unknown_mass == 0
        return np.where(
            counts > 0, self.discounted(1, counts), unknown_mass + pseudocount
        ) / (self.tokens + pseudocount)


@dataclass(frozen=True)
class KatzModel:
    """Katz backoff model over ASCII-lowercased words plus an end token, with a start marker as the initial context."""

    statistics: ModelStatistics
    vocabulary: DataFrame
    tables: DataFrame
    training_texts: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        singletons_up_to: int | None = None,
        path: str | None = None,
        block_bytes: int = BLOCK_BYTES,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Count the n-grams in all rows, including duplicates, and save the model to the new directory ``path``.

        If ``singletons_up_to`` is set, singleton n-grams above that order are pruned: they contribute only to the
        counts of counts, and their mass goes to backoff. Otherwise all n-grams are kept. A null or empty text is a
        single end token. With empty training data, every token is unknown and has probability 1. ``path`` defaults to
        a location in the shared scratch directory. The training texts are also saved there, encoded as word IDs.
        """
        singletons_up_to = order if singletons_up_to is None else singletons_up_to
        if order < 1 or singletons_up_to < 1:
            raise ValueError("A model holds all single words at least")
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "language-model")
        with Scratch(spark) as scratch:
            blocks = scratch.table(build_word_blocks(docs, block_bytes))
            num_docs, num_tokens = blocks.selectExpr(
                "nvl(sum(documents), 0)", "nvl(sum(tokens), 0)"
            ).first()
            shards = Shards(count_partitions(num_tokens, shard_tokens))
            vocabulary = stored(shards.vocabulary(blocks), f"{path}/vocabulary")
            texts = stored(shards.numbered(blocks, vocabulary), f"{path}/texts")
            scratch.release(blocks)

            partial_counts = shards.route.carry(
                map_messages(partial(_count_block, shards, order), texts)
            )
            merge = partial(_merge_counts, shards, singletons_up_to)
            ddl = f"{PARCELS}, tally array<long>, n int"
            counts_table = BucketedTable(
                spark,
                scratch.new_path(),
                ddl,
                count_partitions(shards.count, _SHARDS_PER_BUCKET),
            )
            counts_table.append(apply_by_target(merge, partial_counts, ddl=ddl))
            counts_of_counts = _compute_counts_of_counts(
                counts_table.read(), order, num_docs
            )
            statistics = ModelStatistics(
                shards.count,
                num_tokens,
                counts_of_counts,
                singletons_up_to >= order,
                _SHARDS_PER_BUCKET,
            )
            _write_backoff_tables(
                statistics,
                counts_table.read(),
                _open_ngram_table(spark, path, statistics),
            )
        metadata = lit(json.dumps(asdict(statistics))).alias("json")
        stored(spark.range(1, numPartitions=1).select(metadata), f"{path}/about")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by :meth:`train`."""
        statistics = ModelStatistics(
            **json.loads(
                spark.read.schema("json string").parquet(f"{path}/about").first()[0]
            )
        )
        vocabulary, texts = (
            spark.read.schema(PARCELS).parquet(f"{path}/{name}")
            for name in ("vocabulary", "texts")
        )
        return cls(
            statistics,
            vocabulary,
            _open_ngram_table(spark, path, statistics).read(),
            texts,
        )

    def score(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        waves: int = 4,
        with_training_rows: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

        ``score`` comes from this model and ``base_score`` from a unigram baseline with add-one smoothing. A null or
        empty text is one token. IDs may be null or duplicated, other columns are dropped, and empty input gives empty
        output. ``waves`` sets the number of sequential scoring passes, which reduce peak shuffle storage.
        ``with_training_rows`` also scores the training rows without tokenizing them again.
        """
        with Scratch(docs.sparkSession) as scratch:
            with Scratch(docs.sparkSession) as encoding_scratch:
                num_buckets = int(
                    docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
                )
                blocks = BucketedTable(
                    docs.sparkSession,
                    encoding_scratch.new_path(),
                    WORD_BLOCK_SCHEMA,
                    num_buckets,
                )
                blocks.append(build_word_blocks(docs, block_bytes))
                encoded_df = scratch.table(
                    Shards(self.statistics.shards).numbered(
                        blocks.read(), self.vocabulary
                    )
                )
            datasets = [(encoded_df, encoded_df.count(), _NUM_TABLE_COLUMNS)]
            if with_training_rows:
                width = (
                    _NUM_COUNT_COLUMNS
                    if self.statistics.has_every_gram
                    else _NUM_TABLE_COLUMNS
                )
                datasets.append(
                    (self.training_texts, self.training_texts.count(), width)
                )
            blocks_per_wave = max(
                1, sum(num_blocks for _, num_blocks, _ in datasets) / max(1, waves)
            )
            score_dfs = []
            for texts, num_blocks, width in datasets:
                score_dfs += self._in_waves(
                    texts,
                    num_blocks,
                    max(1, round(num_blocks / blocks_per_wave)),
                    width,
                )
        return reduce(DataFrame.union, score_dfs)

    def _in_waves(
        self, encoded_df: DataFrame, num_blocks: int, waves: int, width: int
    ) -> Iterator[DataFrame]:
        """Yield the materialized scores for each pass, fetching ``width`` value columns per n-gram."""
        shards = Shards(self.statistics.shards)
        for wave in range(waves):
            texts = encoded_df.where(pmod(xxhash64("target"), lit(waves)) == wave)
            requests = map_messages(
                partial(_request_text_ngrams, shards, self.statistics.order), texts
            )
            responses = shards.answers(
                self.tables, requests, count_partitions(num_blocks, waves), width
            )
            yield stored(
                apply_by_target(
                    partial(_score_block, self.statistics, shards, width),
                    texts,
                    responses,
                    ddl=_SCORES_SCHEMA,
                )
            )


def _open_ngram_table(
    spark: SparkSession, path: str, statistics: ModelStatistics
) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{path}/ngrams",
        PARCELS,
        count_partitions(statistics.shards, statistics.shards_a_bucket),
    )


def _count_block(
    shards: Shards, highest: int, block: int, rows: pa.Table
) -> Iterator[Parcel]:
    texts = EncodedTexts(*unpack_leading_columns(rows, 4))
    for order in range(1, highest + 1):
        ngrams = shards.dealt(texts.grams(order))
        yield from ngrams.parcels(block, ngrams.counts)


def _merge_counts(
    shards: Shards, singletons_up_to: int, shard: int, parcels: pa.Table
) -> list[tuple]:
    order = shards.order_of(shard)
    *ngrams, counts = unpack_without_origins(parcels, order + 1)
    first_indices, counts = sum_counts_by_ngram(ngrams, counts)
    counts_of_counts = np.bincount(np.minimum(counts, _MAX_DISCOUNTED_COUNT + 2))
    keep_indices = np.flatnonzero(counts > (order > singletons_up_to))
    # Sort by first word to improve compression. 16-bit keys allow a linear-time radix sort.
    keep_indices = keep_indices[
        ngrams[0][first_indices[keep_indices]].astype(np.uint16).argsort(kind="stable")
    ]
    rows = first_indices[keep_indices]
    zeros = np.zeros_like(keep_indices)
    return [
        (
            shard,
            shard,
            pack_columns(
                *(column[rows] for column in ngrams), counts[keep_indices], zeros, zeros
            ),
            counts_of_counts,
            order,
        )
    ]


def _compute_counts_of_counts(
    counts_df: DataFrame, order: int, num_docs: int
) -> list[list[int]]:
    """Return the counts of counts per order, excluding the start marker. The last bin holds all larger counts."""
    counts_of_counts = [[0] * (_MAX_DISCOUNTED_COUNT + 3) for _ in range(order)]
    for n, count, num_ngrams in (
        counts_df.select("n", posexplode("tally"))
        .groupBy("n", "pos")
        .sum("col")
        .collect()
    ):
        counts_of_counts[n - 1][count] = num_ngrams
    if num_docs:
        counts_of_counts[0][min(num_docs, _MAX_DISCOUNTED_COUNT + 2)] -= 1
    return counts_of_counts


def _write_backoff_tables(
    statistics: ModelStatistics, counts_df: DataFrame, model_table: BucketedTable
) -> None:
    """Compute and write backoff weights from the lowest order up, since each order depends on the previous one."""
    shards = Shards(statistics.shards)
    tables = [
        counts_df.where(col("n") == n).drop("tally", "n")
        for n in range(1, statistics.order + 1)
    ]
    for n, (contexts, higher_order) in enumerate(pairwise(tables), 1):
        weighted_dfs = (
            [model_table.read().where(col("target") >= (n - 2) * shards.count)]
            if n > 1
            else []
        )
        lower_orders = reduce(DataFrame.union, weighted_dfs, contexts)
        waves = min(_BACKOFF_PASSES, shards.count, n)
        for wave in range(waves):
            following = partial(_select_continuations, shards, wave, waves)
            requests = map_messages(
                partial(_request_lower_order, shards, following), higher_order
            )
            responses = shards.answers(
                lower_orders, requests, shards.count, _NUM_COUNT_COLUMNS
            )
            sums = apply_by_target(
                partial(_sum_by_context, statistics, shards, following),
                higher_order,
                responses,
            )
            wave_contexts = contexts.where(col("target") % waves == wave)
            model_table.append(
                apply_by_target(
                    partial(_compute_backoff_weights, shards),
                    wave_contexts,
                    shards.route.carry(sums),
                )
            )
    model_table.append(tables[-1])


def _select_continuations(
    shards: Shards, wave: int, waves: int, shard: int, table: pa.Table
) -> list[np.ndarray]:
    """Return the word IDs and counts of the shard's n-grams whose contexts are processed in this pass."""
    order = shards.order_of(shard)
    columns = unpack_leading_columns(table, order + 1)
    if waves == 1:
        return columns
    rows = np.flatnonzero(shards.holding(columns[: order - 1]) % waves == wave)
    return [column.take(rows) for column in columns]


def _request_lower_order(
    shards: Shards, following: _Following, shard: int, table: pa.Table
) -> Iterator[Parcel]:
    """Yield lookup requests for each n-gram's suffix (all but the first word) and that suffix's context."""
    *ngrams, _ = following(shard, table)
    yield from shards.ask(shard, ngrams[1:])
    if len(ngrams) > 2:
        yield from shards.ask(shard, ngrams[1:-1])


def _sum_by_context(
    statistics: ModelStatistics,
    shards: Shards,
    following: _Following,
    shard: int,
    table: pa.Table,
    mail: pa.Table,
) -> Iterator[Parcel]:
    """Sum the discounted counts and the lower-order probabilities of each context's continuations."""
    order = shards.order_of(shard)
    responses = unpack_with_origins(mail, _NUM_COUNT_COLUMNS)
    *ngrams, counts = following(shard, table)
    suffix_counts = _NgramEntries(*shards.read(ngrams[1:], responses)).seen()
    if order == 2:
        lower_order_probs = statistics.word_probabilities(suffix_counts)
    else:
        suffix_contexts = _NgramEntries(*shards.read(ngrams[1:-1], responses))
        lower_order_probs = (
            statistics.discounted(order - 1, suffix_counts) / suffix_contexts.total()
        )
    contexts = shards.dealt(ngrams[:-1])
    return contexts.parcels(
        shard,
        *map(
            partial(np.bincount, contexts.numbers()),
            (statistics.discounted(order, counts), lower_order_probs),
        ),
    )


def _compute_backoff_weights(
    shards: Shards, shard: int, table: pa.Table, sums: pa.Table
) -> list[Parcel]:
    order = shards.order_of(shard)
    *ngrams, counts = unpack_leading_columns(table, order + 1)
    *contexts, discounted_sums, lower_order_mass = unpack_without_origins(
        sums, order + 2
    )
    rows = lookup_indices(hash_ngrams(contexts), hash_ngrams(ngrams))
    discounted_sums, lower_order_mass = (
        np.bincount(rows, values.view(float), len(counts))
        for values in (discounted_sums, lower_order_mass)
    )
    pseudocounts = (discounted_sums >= counts).astype(np.int64)
    weights = (
        (counts + pseudocounts - discounted_sums)
        / (counts + pseudocounts)
        / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    )
    return [
        (shard, shard, pack_columns(*ngrams, counts, pseudocounts, np.log10(weights)))
    ]


def _request_text_ngrams(
    shards: Shards, highest: int, block: int, rows: pa.Table
) -> Iterator[Parcel]:
    texts = EncodedTexts(*unpack_leading_columns(rows, 4))
    for order in range(1, highest + 1):
        yield from shards.ask(block, texts.grams(order))


def _score_block(
    statistics: ModelStatistics,
    shards: Shards,
    width: int,
    _: int,
    rows: pa.Table,
    mail: pa.Table,
) -> Iterator[tuple]:
    texts = EncodedTexts(*unpack_leading_columns(rows, 4))
    responses = unpack_with_origins(mail, width)
    entries = {}
    end_masks = {}
    for order in range(1, statistics.order + 1):
        lookup = _NgramEntries(*shards.read(texts.grams(order), responses))
        entries[order], end_masks[order] = lookup._replace(
            rows=np.zeros(len(texts.words), np.int32)
        ), texts.ends(order)
        entries[order].rows[end_masks[order]] = lookup.rows

    def compute_log_probs(order: int, positions: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token at ``positions`` given the preceding ``order - 1`` tokens."""
        counts = entries[order].seen(positions)
        if order == 1:
            return np.log10(statistics.word_probabilities(counts))
        contexts = entries[order - 1]
        log_probs = np.empty(len(positions))
        seen = np.flatnonzero(counts > 0)
        unseen = np.flatnonzero(counts == 0)
        log_probs[seen] = np.log10(
            statistics.discounted(order, counts[seen])
            / contexts.total(positions[seen] - 1)
        )
        log_probs[unseen] = contexts.log_backoff(
            positions[unseen] - 1
        ) + compute_log_probs(order - 1, positions[unseen])
        return log_probs

    # Tokens at the start of a text lack a full context, so score each at the highest order available.
    token_positions = np.flatnonzero(texts.ends(2))
    starts = sizes_to_offsets(texts.sizes - 1)[:-1]
    max_orders = np.sum(list(end_masks.values()), axis=0, dtype=np.uint8)[
        token_positions
    ]
    scores = np.empty(len(token_positions))
    for order in entries:
        scores[max_orders == order] = compute_log_probs(
            order, token_positions[max_orders == order]
        )
    counts = entries[1].seen(token_positions)
    base_scores = np.log10(
        (counts + 1) / (statistics.tokens + statistics.distinct_tokens + 1)
    )
    token_metrics = np.sign(counts), base_scores, scores
    ids = pa.array(texts.ids, mask=texts.has_id == 0).to_pylist()
    return zip(
        ids,
        texts.sizes - 1,
        *(np.add.reduceat(values, starts) for values in token_metrics),
        strict=True,
    )
