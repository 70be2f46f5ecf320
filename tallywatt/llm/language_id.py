"""Identify languages with a byte-level bidirectional recurrent network.

Texts are split into segments of the length used in training, and segments are batched across documents, so the cost
of a text is linear in its size. The network predicts a language distribution for each byte, and these are
mean-pooled to get the document's distribution. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, sequence, xxhash64

from tallywatt.llm.recurrent import PADDING, BidirectionalGru
from tallywatt.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tallywatt.llm.support.columns import count_partitions, text
from tallywatt.llm.support.scratch import Scratch
from tallywatt.llm.support.tasks import Columns, map_slices, with_results
from tallywatt.llm.support.texts import TextBuffer

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_TRAINING_BATCH_SIZE = 128
_MIN_TRAINING_STEPS = 120
_SCORING_BATCH_BYTES = 1 << 16
_LEARNING_RATE = 0.04
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network with its language labels and the segment length after which its hidden state resets."""

    languages: tuple[str, ...]
    network: BidirectionalGru
    segment_bytes: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        sample_rows: int = 2000,
        hidden: int = 8,
        epochs: int = 1,
        segment_bytes: int = 128,
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns of at most ``sample_rows`` rows, balanced across languages.

        Each epoch streams every byte of the sample as segments; small samples get extra epochs. Rows with no language
        or no letters are ignored, and if none remain, every text is predicted as undetermined. Raises ``ValueError``
        for more than ``MAX_LANGUAGES`` languages. Sampling and ordering are based on text hashes, so the model does
        not depend on IDs, duplicate rows, partitioning or row order.
        """
        labelled = docs.select(col("lang").cast("string"), text()).where(
            col("lang").isNotNull()
        )
        sample = _sample_per_language(
            labelled.where(col("text").rlike(_LETTER_PATTERN)), sample_rows
        )
        with Scratch(docs.sparkSession) as scratch:
            split_texts = partial(_split_into_segments, segment_bytes)
            segments = scratch.table(
                map_slices(
                    sample,
                    split_texts,
                    "segment binary, lang string, draw double, start long",
                )
            )
            counts = dict(sorted(segments.groupBy("lang").count().collect()))
            network = BidirectionalGru.random(
                hidden, max(len(counts), 1), np.random.default_rng(0)
            )
            if len(counts) > 1:
                epochs = max(
                    epochs,
                    count_partitions(
                        _MIN_TRAINING_STEPS * _TRAINING_BATCH_SIZE, sum(counts.values())
                    ),
                )
                num_steps = count_partitions(
                    epochs * sum(counts.values()), _TRAINING_BATCH_SIZE
                )
                learning_rates = np.linspace(
                    _LEARNING_RATE, _LEARNING_RATE / 10, num_steps
                ).tolist()
                network = network.trained(
                    _iter_training_batches(
                        segments, list(counts), epochs, segment_bytes
                    ),
                    learning_rates,
                )
        return cls(tuple(counts), network, segment_bytes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and ``byte_langs`` (the language index of each byte).

        Null texts and texts without letters get ``und`` with a score of 0. Ties go to the language that sorts first.
        Only ``text`` is read, so duplicate rows get the same result. Other columns are passed through.
        """
        is_determined = text().rlike(_LETTER_PATTERN) & lit(bool(self.languages))
        result_schema = "lang_pred string, score double, byte_langs binary"
        return with_results(
            docs,
            [text(), is_determined],
            self._label,
            result_schema,
            slice_bytes=2 << 20,
        )

    def _label(self, column: pa.Array, is_determined: pa.Array) -> Columns:
        texts = TextBuffer.of(column)
        batch_size = count_partitions(_SCORING_BATCH_BYTES, self.segment_bytes)
        text_indices, starts = _segment_starts(texts, self.segment_bytes)
        pooled = np.zeros((len(texts), len(self.network.bias)))
        byte_labels = [b""]
        for batch_start in range(0, len(text_indices), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            sequences = _build_padded_segments(
                texts, text_indices[batch], starts[batch], self.segment_bytes
            )
            valid_mask = sequences != PADDING
            probabilities = self.network.probabilities(sequences) * valid_mask
            np.add.at(pooled, text_indices[batch], probabilities.sum(axis=1).T)
            byte_labels.append(
                probabilities.argmax(axis=0).astype(np.uint8).T[valid_mask.T].tobytes()
            )

        is_determined = is_determined.to_numpy(zero_copy_only=False)
        predictions = np.array([*self.languages, UNDETERMINED], object)[
            np.where(is_determined, pooled.argmax(axis=1), -1)
        ]
        scores = np.divide(
            pooled.max(axis=1),
            pooled.sum(axis=1),
            out=np.zeros(len(texts)),
            where=is_determined,
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(texts.sizes)),
            pa.py_buffer(b"".join(byte_labels)),
        ]
        return (
            predictions,
            scores,
            pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
        )


def _sample_per_language(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """Return a stratified sample of distinct, untruncated texts with the lowest hash (``draw``) in each language."""
    counts = dict(labelled.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, sample_rows)} languages"
        )
    quota = sample_rows // max(len(counts), 1)
    fractions = create_map(
        *(
            lit(value)
            for lang, count in counts.items()
            for value in (lang, (2 * quota + 32) / count)
        )
    )
    fractions = fractions.cast("map<string, double>")
    hashed = labelled.select(
        "text", "lang", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    # Prefilter by hash so that the window only sorts about twice the quota for each language.
    prefiltered = hashed.where(col("draw") <= fractions[col("lang")]).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        prefiltered.withColumn("place", row_number)
        .where(col("place") <= quota)
        .drop("place")
    )


def _split_into_segments(
    segment_bytes: int, column: pa.Array, languages: pa.Array, draws: pa.Array
) -> list[Columns]:
    texts = TextBuffer.of(column)
    text_indices, starts = _segment_starts(texts, segment_bytes)
    segments = texts.spans(
        starts, np.minimum(starts + segment_bytes, texts.ends[text_indices])
    ).strings()
    return [
        (
            segments,
            languages.take(text_indices),
            draws.take(text_indices),
            starts - texts.offsets[text_indices],
        )
    ]


def _iter_training_batches(
    segments: DataFrame, languages: list[str], epochs: int, segment_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches covering each segment once per epoch, shuffled in Spark and fetched one partition at a time."""
    repeated = segments.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    shuffled = repeated.orderBy(
        "epoch", xxhash64("epoch", "lang", "draw", "start")
    ).select("segment", "lang")
    for rows in batched(
        shuffled.toLocalIterator(prefetchPartitions=True), _TRAINING_BATCH_SIZE
    ):
        texts = TextBuffer.of(pa.array([segment for segment, _ in rows]))
        sequences = _build_padded_segments(
            texts, np.arange(len(rows)), texts.offsets[:-1], segment_bytes
        )
        yield sequences, np.array([languages.index(lang) for _, lang in rows])


def _segment_starts(
    texts: TextBuffer, segment_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting byte offset of each segment."""
    segment_counts = -(-texts.sizes // segment_bytes)
    text_indices = sizes_to_segment_ids(segment_counts)
    return text_indices, texts.offsets[text_indices] + segment_bytes * concat_ranges(
        0, segment_counts
    )


def _build_padded_segments(
    texts: TextBuffer, text_indices: np.ndarray, starts: np.ndarray, segment_bytes: int
) -> np.ndarray:
    positions = starts + np.arange(segment_bytes)[:, None]
    valid_mask = positions < texts.offsets[text_indices + 1] - 1
    return np.where(
        valid_mask, texts.data.take(positions, mode="clip"), np.intp(PADDING)
    )
