"""Score text quality with logistic regression over hashed word n-grams.

Features are n-grams of both words and *word shapes*. A shape encodes the character class (lowercase, uppercase, digit
or the symbol itself) of a word's first and last byte, and whether the word repeats the previous one. Shapes let a few
examples of all-caps text, markup or repeated words generalise across vocabularies and languages.

Training uses follow-the-regularised-leader (FTRL) updates (McMahan et al., 2013). Shards of the training set are fitted
in parallel on the executors and their weights are averaged. Scoring is one sparse dot product per text, with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, xxhash64

from tallywatt.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_runs,
    slice_by_size,
)
from tallywatt.llm.support.columns import count_partitions, text
from tallywatt.llm.support.hashing import combine_hashes, mix64, sliding_reduce
from tallywatt.llm.support.parcels import apply_by_target
from tallywatt.llm.support.tasks import SLICE_BYTES, Columns, with_results
from tallywatt.llm.support.texts import TextBuffer
from tallywatt.session import checkpoint_to_shared_dir

_FEATURE_BITS = 20
_BIAS_INDEX = 1 << _FEATURE_BITS
_SHARD_ROWS = 2000
_MIN_UPDATES = 4000

_BYTE_TO_SHAPE = np.arange(256)
for _kind in (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    b"0123456789",
):
    _BYTE_TO_SHAPE[list(_kind)] = _kind[0]


class FtrlOptimizer(NamedTuple):
    """FTRL optimizer with a per-feature learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised, linearised cumulative loss."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
    ) -> np.ndarray:
        """Fit weights with one update per (features, values) example per epoch. Small datasets get extra epochs."""
        z, sq_grad_sums = np.zeros((2, _BIAS_INDEX + 1))
        for _ in range(max(self.epochs, _MIN_UPDATES // len(labels))):
            for (features, values), label in zip(examples, labels, strict=True):
                old_sq_sums = sq_grad_sums[features]
                weights = self.weights(z[features], old_sq_sums)
                gradient = (_sigmoid(weights @ values) - label) * values
                sq_grad_sums[features] = new_sq_sums = old_sq_sums + gradient * gradient
                z[features] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self.weights(z, sq_grad_sums)


@dataclass(frozen=True)
class QualityClassifier:
    """Sparse logistic regression model: non-zero feature indices, their weights and the maximum n-gram order."""

    features: np.ndarray
    weights: np.ndarray
    order: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = 40_000,
        order: int = 2,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> Self:
        """Train on the full document texts, joined on ``doc_id`` to the binary ``label_col`` column of ``labels``.

        At most ``sample_rows`` labels are sampled by id hash, which keeps them small enough to broadcast. Null,
        non-binary and unmatched labels are ignored, and duplicate labels count once. With no training data, the model
        scores every text 0.5. The model is independent of partitioning and row order.
        """
        valid = (
            labels.select("doc_id", col(label_col).cast("int").alias("label"))
            .where("label IN (0, 1)")
            .distinct()
        )
        valid = valid.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = checkpoint_to_shared_dir(
            valid.orderBy(xxhash64("doc_id"), "label").limit(sample_rows)
        )
        shard = pmod(
            xxhash64("doc_id"), lit(count_partitions(sample.count(), _SHARD_ROWS))
        ).alias("target")
        examples = docs.select("doc_id", text()).join(broadcast(sample), "doc_id")
        examples = examples.select(
            shard, xxhash64("text", "doc_id", "label").alias("turn"), "text", "label"
        )
        fitted = apply_by_target(
            partial(_fit_shard, optimizer, order),
            examples,
            ddl="feature int, weight double",
        )
        # Sum as decimals to be order-independent. Every shard emits the bias, so its count is the number of shards.
        sums = fitted.groupBy("feature").agg(
            expr("double(sum(cast(weight AS decimal(28, 12))))"), count("*")
        )
        features, weights, shard_counts = (
            column.to_numpy() for column in sums.toArrow().columns
        )
        return cls(features, weights / shard_counts.max(initial=1), order)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1. Null, empty and whitespace-only texts are scored by the bias alone.

        Only ``text`` is read, so duplicate rows get the same score. Other columns are passed through.
        """
        return with_results(
            docs, [text()], self._dot_products, f"{output_col} double", 2 * SLICE_BYTES
        )

    def _dot_products(self, texts: pa.Array) -> Columns:
        weights = np.zeros(_BIAS_INDEX + 1, np.float32)
        weights[self.features] = self.weights
        features, values, counts = _extract_features(texts, self.order)
        return [
            _sigmoid(
                np.add.reduceat(
                    weights[features] * values, sizes_to_offsets(counts)[:-1]
                )
            )
        ]


def _extract_features(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, values and per-text counts. Values are sqrt(relative n-gram frequency); the bias is 1."""
    words = TextBuffer.of(texts).words()
    text_ids = sizes_to_segment_ids(words.counts)
    hashes = words.hashes()
    shapes = (
        _BYTE_TO_SHAPE[words.data[words.starts]] << 9
        | _BYTE_TO_SHAPE[words.data[words.ends - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    keys = [np.arange(len(texts)) << _FEATURE_BITS + 1 | _BIAS_INDEX]
    for tokens in (hashes, mix64(shapes)):
        for n in range(1, order + 1):
            ngrams = sliding_reduce(tokens, n, combine_hashes)
            ngram_text_ids = text_ids[: len(ngrams)]
            keys.append(
                (ngram_text_ids << _FEATURE_BITS + 1 | ngrams & _BIAS_INDEX - 1)[
                    ngram_text_ids == text_ids[n - 1 :]
                ]
            )
    keys = np.concatenate(keys)
    keys = np.sort(keys.astype(np.min_scalar_type(keys.max())))
    run_starts, counts = find_runs(keys)
    text_ids, features = np.divmod(keys[run_starts].astype(np.int64), 2 * _BIAS_INDEX)
    totals = np.maximum(np.bincount(text_ids, counts) - 1, 1)
    return (
        features,
        np.where(features == _BIAS_INDEX, 1, np.sqrt(counts / totals[text_ids])),
        np.bincount(text_ids),
    )


def _fit_shard(
    optimizer: FtrlOptimizer, order: int, _: int, rows: pa.Table
) -> Iterator[tuple[int, float]]:
    rows, examples = rows.sort_by("turn"), []
    for start, length in slice_by_size(TextBuffer.of(rows["text"]).sizes, SLICE_BYTES):
        features, values, counts = _extract_features(
            rows["text"].slice(start, length), order
        )
        split_points = sizes_to_offsets(counts)[1:-1]
        examples += zip(
            np.split(features, split_points),
            np.split(values, split_points),
            strict=True,
        )
    weights = optimizer.fit(examples, rows["label"].to_pylist())
    features = np.append(np.flatnonzero(weights[:_BIAS_INDEX]), _BIAS_INDEX)
    return zip(features.tolist(), weights[features].tolist(), strict=True)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
