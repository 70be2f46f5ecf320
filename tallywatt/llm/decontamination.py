"""Detect benchmark items in documents to keep test questions out of the training data.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document. As in LSH
Ensemble (Zhu et al., 2016), sets are partitioned by size so that containment gives a lower bound on similarity: items
are grouped into power-of-two size classes, and documents are split into passages of matching size for each class. An
item that shares a MinHash value with any passage is a candidate, verified by its exact containment in the document.

The bound holds regardless of where the item's shingles occur in the document. A small benchmark is sent to every
task, which avoids shuffling the documents. A large one stays distributed and is joined to the passages.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallywatt.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tallywatt.llm.support.columns import (
    count_partitions,
    text,
    total,
    unique_column_name,
)
from tallywatt.llm.support.hashing import minhash_multipliers
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.llm.support.tasks import Columns, map_slices, with_results
from tallywatt.llm.support.texts import SHINGLE_WORDS, Shingles, TextBuffer, shingles

# Size limit for the benchmark items a task holds in memory. Larger benchmarks are joined to the documents.
INDEX_BYTES = 16 << 20

_ITEM_BYTES = 256
_PREFILTER_MASK = (1 << 22) - 1
_MATCH_SCHEMA = (
    "item_id: long, n_shared: long, n_item_shingles: long, containment: double"
)
_SKETCH_SCHEMA = (
    "item_id long, width int, least long, shingles array<long>, minwise array<long>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return one row per document-item match: doc_id, item_id, n_shared, n_item_shingles and containment.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Containment is the fraction of the item's distinct
    ``width``-word shingles (ASCII-lowercased) found in the document; a shorter item is treated as a single shingle.
    A pair at ``threshold`` is found with probability at least ``recall``, and pairs below it are never returned.
    Null texts and texts without words never match, and IDs may be null. Duplicate items count once, duplicate
    documents are each reported, and other columns are dropped. If either input is empty, so is the result.
    """
    texts = docs.select("doc_id", "text")
    search = _SearchConfig(**options)
    items, num_blocks = _prepare_items(benchmark, search)
    if num_blocks == 1:
        return (
            _BenchmarkIndex(items.toArrow(), search)
            .mark(texts, "matches")
            .select("doc_id", inline("matches"))
        )
    keys = texts.select("doc_id", _text_key().alias("key"))
    return keys.join(
        _find_matches_by_join(texts, items, num_blocks, search), "key"
    ).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a benchmark item, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    search = _SearchConfig(**options)
    items, num_blocks = _prepare_items(benchmark, search)
    if num_blocks == 1:
        return (
            _BenchmarkIndex(items.toArrow(), search)
            .mark(docs, matches_col)
            .where(size(matches_col) == 0)
            .drop(matches_col)
        )
    contaminated_keys = _find_matches_by_join(docs, items, num_blocks, search).select(
        col("key").alias(matches_col)
    )
    return docs.join(contaminated_keys, _text_key() == col(matches_col), "left_anti")


def drop_contaminated_with_originals(
    docs: DataFrame, originals: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Like :func:`drop_contaminated`, but also drop documents whose text in ``originals`` is contaminated.

    Cleaning can remove the lines of a widely duplicated item but leave its beginning and end. If several originals
    share an ID, all must be contaminated to count. Documents with a null ID or no original use only their own text.
    """
    texts = originals.select("doc_id", "text")
    original_id_col = unique_column_name(docs, "original_id")
    contaminated_ids = texts.select("doc_id").subtract(
        drop_contaminated(texts, benchmark, **options).select("doc_id")
    )
    remaining_docs = docs.join(
        stored(contaminated_ids).toDF(original_id_col),
        col("doc_id") == col(original_id_col),
        "left_anti",
    )
    return drop_contaminated(remaining_docs, benchmark, **options)


@dataclass(frozen=True)
class _SearchConfig:
    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    recall: float = 0.999999
    index_bytes: int = INDEX_BYTES

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall must lie between 0 and 1")

    def multipliers(self, min_size: int) -> np.ndarray:
        """Return enough MinHash multipliers to reach the target recall for the size class starting at ``min_size``."""
        # A collision requires the item's minimum shingle to be in the document and to be its passage's minimum too.
        collision_prob = self.threshold * min_size / (min_size + 2 * min_size - 1)
        return minhash_multipliers(
            math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))
        )

    def item_sets(self, texts: pa.Array) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield the index, shingle width, size class and distinct shingles of each item that has words."""
        words = TextBuffer.of(texts).lowered().words()
        widths = np.minimum(words.counts, self.width)
        for width in set(widths.tolist()) - {0}:
            shingle_sets = shingles(words, width).distinct().per_text()
            for item_idx in np.flatnonzero(widths == width).tolist():
                yield item_idx, width, 1 << len(
                    shingle_sets[item_idx]
                ).bit_length() - 1, shingle_sets[item_idx]


def _prepare_items(
    benchmark: DataFrame, search: _SearchConfig
) -> tuple[DataFrame, int]:
    """Return the deduplicated items and the number of ``index_bytes`` blocks needed to hold them."""
    items = benchmark.select(col("item_id").cast("long"), text()).distinct()
    return items, count_partitions(
        total(items, octet_length("text") + _ITEM_BYTES), search.index_bytes
    )


def _split_passages(
    doc_shingles: Shingles, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into passages for a size class, returning each passage's document index and start offset."""
    passage_counts = -(-doc_shingles.counts // (2 * min_size))
    doc_indices = sizes_to_segment_ids(passage_counts)
    return doc_indices, sizes_to_offsets(doc_shingles.counts)[
        doc_indices
    ] + 2 * min_size * concat_ranges(0, passage_counts)


def _text_key() -> Column:
    return substring(unhex(sha2(text(), 256)), 1, 16)


def _find_matches_by_join(
    docs: DataFrame, items: DataFrame, num_blocks: int, search: _SearchConfig
) -> DataFrame:
    """Return the matches for each distinct text, identified by its hash ``key``.

    The join key is the shingle that produced a MinHash value, so all permutations and size classes share rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        sketches = map_slices(
            items.select("text", "item_id"),
            partial(_sketch_items, search),
            _SKETCH_SCHEMA,
        )
        sketches = scratch.table(
            sketches.withColumn("item", monotonically_increasing_id())
        )
        classes = dict(sketches.groupBy("width").agg(collect_set("least")).collect())
        texts = scratch.table(
            docs.select(text()).distinct().withColumn("key", _text_key())
        )
        passages = map_slices(
            texts,
            partial(_sketch_passages, search, classes),
            "key binary, shingle long",
        )
        # Force sort-merge joins: Spark estimates table sizes from the compressed files and might broadcast them.
        min_shingles = sketches.select(
            "item", explode("minwise").alias("shingle")
        ).hint("merge")
        pairs = (
            passages.join(min_shingles, "shingle")
            .select("key", "item")
            .distinct()
            .join(sketches.hint("merge"), "item")
        )
        # Limit each row to one block of items, regardless of how many candidates a text has.
        by_block = pairs.groupBy("key", pmod(xxhash64("item"), lit(num_blocks)))
        candidate_items = by_block.agg(
            collect_list(struct("item_id", "width", "shingles")).alias("items")
        )
        candidates = (
            texts.hint("merge")
            .join(candidate_items, "key")
            .select("text", "key", "items")
        )
        return stored(
            map_slices(
                candidates,
                partial(_verify_candidates, search),
                f"struct<key: binary, {_MATCH_SCHEMA}>",
            )
        )


def _sketch_items(
    search: _SearchConfig, texts: pa.Array, ids: pa.Array
) -> Iterator[Columns]:
    rows = []
    for item_idx, width, min_size, hashes in search.item_sets(texts):
        min_shingles = np.unique(
            hashes[np.outer(search.multipliers(min_size), hashes).argmin(axis=1)]
        )
        rows.append((ids[item_idx].as_py(), width, min_size, hashes, min_shingles))
    if rows:
        yield list(zip(*rows, strict=True))


def _sketch_passages(
    search: _SearchConfig,
    classes: dict[int, list[int]],
    texts: pa.Array,
    keys: pa.Array,
) -> Iterator[Columns]:
    words = TextBuffer.of(texts).lowered().words()
    for width, min_sizes in classes.items():
        doc_shingles = shingles(words, width)
        is_min = np.zeros(len(doc_shingles.hashes), bool)
        for min_size in min_sizes:
            starts = _split_passages(doc_shingles, min_size)[1]
            lengths = np.diff(starts, append=len(is_min))
            for multiplier in search.multipliers(min_size):
                permuted = doc_shingles.hashes * multiplier
                is_min |= permuted == np.minimum.reduceat(permuted, starts).repeat(
                    lengths
                )
        counts = np.bincount(
            sizes_to_segment_ids(doc_shingles.counts)[is_min], minlength=len(texts)
        )
        min_shingles = Shingles(doc_shingles.hashes[is_min], counts).distinct()
        yield keys.take(sizes_to_segment_ids(min_shingles.counts)), min_shingles.hashes


def _verify_candidates(
    search: _SearchConfig, texts: pa.Array, keys: pa.Array, candidates: pa.Array
) -> Iterator[Columns]:
    words = TextBuffer.of(texts).lowered().words()
    rows = []
    widths = candidates.flatten().field("width").unique().to_pylist()
    shingles_by_width = {width: shingles(words, width).per_text() for width in widths}
    for doc_idx, key in enumerate(keys.to_pylist()):
        for item in candidates[doc_idx]:
            item_shingles = item["shingles"].values.to_numpy()
            num_shared = int(
                np.isin(
                    item_shingles, shingles_by_width[item["width"].as_py()][doc_idx]
                ).sum()
            )
            if (containment := num_shared / len(item_shingles)) >= search.threshold:
                rows.append(
                    (
                        key,
                        item["item_id"].as_py(),
                        num_shared,
                        len(item_shingles),
                        containment,
                    )
                )
    if rows:
        yield list(zip(*rows, strict=True))


class _SizeClass:
    """MinHash index for items with at least ``min_size`` and fewer than ``2 * min_size`` shingles."""

    def __init__(
        self, min_size: int, shingle_sets: dict[int, np.ndarray], search: _SearchConfig
    ) -> None:
        self._least = min_size
        self._multipliers = search.multipliers(min_size)
        minhashes = np.concatenate(
            [
                np.outer(self._multipliers, hashes).min(axis=1)
                for hashes in shingle_sets.values()
            ]
        )
        order = minhashes.argsort()
        self._values, self._items = (
            minhashes[order],
            np.repeat(list(shingle_sets), len(self._multipliers))[order],
        )

    def candidates(self, doc_shingles: Shingles) -> set[tuple[int, int]]:
        """Return the (document, item) index pairs that share a MinHash value in at least one passage."""
        doc_indices, starts = _split_passages(doc_shingles, self._least)
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self._values & _PREFILTER_MASK] = True
        hits = set()
        permuted = np.empty_like(doc_shingles.hashes)
        for multiplier in self._multipliers:
            minhashes = np.minimum.reduceat(
                np.multiply(doc_shingles.hashes, multiplier, out=permuted), starts
            )
            passed = np.flatnonzero(prefilter[minhashes & _PREFILTER_MASK])
            hit_starts, hit_ends = (
                self._values.searchsorted(minhashes[passed], side).tolist()
                for side in ("left", "right")
            )
            hits.update(
                zip(doc_indices[passed].tolist(), hit_starts, hit_ends, strict=True)
            )
        return {
            (doc_idx, item_idx)
            for doc_idx, start, end in hits
            for item_idx in self._items[start:end].tolist()
        }


class _BenchmarkIndex:
    """In-memory index of a small benchmark, grouped by shingle width and size class."""

    def __init__(self, items: pa.Table, search: _SearchConfig) -> None:
        self._ids = items["item_id"].to_pylist()
        self._threshold = search.threshold
        self._sets: dict[int, np.ndarray] = {}
        self._classes: dict[int, list[_SizeClass]] = defaultdict(list)
        sets_by_class = defaultdict(dict)
        for item_idx, width, min_size, hashes in search.item_sets(items["text"]):
            self._sets[item_idx] = sets_by_class[width, min_size][item_idx] = hashes
        for (width, min_size), shingle_sets in sets_by_class.items():
            self._classes[width].append(_SizeClass(min_size, shingle_sets, search))

    def mark(self, docs: DataFrame, output_col: str) -> DataFrame:
        return with_results(
            docs, [text()], self._search, f"{output_col} array<struct<{_MATCH_SCHEMA}>>"
        )

    def _search(self, texts: pa.Array) -> Columns:
        words = TextBuffer.of(texts).lowered().words()
        matches = [[] for _ in range(len(texts))]
        for width, classes in self._classes.items():
            doc_shingles = shingles(words, width)
            offsets = sizes_to_offsets(doc_shingles.counts)
            for doc_idx, item_idx in sorted(
                pair
                for size_class in classes
                for pair in size_class.candidates(doc_shingles)
            ):
                item_shingles = self._sets[item_idx]
                num_shared = int(
                    np.isin(
                        item_shingles,
                        doc_shingles.hashes[offsets[doc_idx] : offsets[doc_idx + 1]],
                    ).sum()
                )
                if (containment := num_shared / len(item_shingles)) >= self._threshold:
                    matches[doc_idx].append(
                        (
                            self._ids[item_idx],
                            num_shared,
                            len(item_shingles),
                            containment,
                        )
                    )
        return [matches]
