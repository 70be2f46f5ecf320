"""Cluster near-duplicate documents into connected components by shingle set similarity.

Documents with identical sets collapse into one vertex. The chosen-path join generates candidate groups of vertices,
and each edge is verified on the full sets, in *tiles* of bounded size. A tile emits a spanning forest, not all pairs.

A group too large for one tile is split into chunks that share a few pivots, which connects a cluster of close
duplicates in linear time. Outliers, the members left outside the group's largest component, are then compared with the
rest. If there are many, as with filled-in templates, most pairs are first pruned by counting unshared shingles.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallywatt.llm.chosen_path import (
    SIGNATURE_LENGTH,
    ChosenPathForest,
    minhash_signatures,
)
from tallywatt.llm.support.arrays import (
    factorize,
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_runs,
    label_components,
)
from tallywatt.llm.support.columns import (
    document_key,
    doc_id_sort_key,
    text,
    unique_column_name,
)
from tallywatt.llm.support.components import EDGE_SCHEMA, connected_components
from tallywatt.llm.support.hashing import mix64
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.llm.support.tasks import Columns, map_groups, map_slices
from tallywatt.llm.support.texts import SHINGLE_WORDS, shingle_sets

# Shingles per slot of chunk capacity, so chunks of long documents have fewer members.
_SHINGLES_PER_PLACE = 1000
_PIVOTS = 16
# Comparing a group with this many outlier chunks costs about as much as counting its shingles.
_FEW_OUTER_CHUNKS = 4
_TEXTS_PER_BATCH = 256
_SHINGLES_PER_PRODUCT = 4096


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WORDS,
    recall: float = 0.999,
    chunk_size: int = 512,
    **tree_options: int,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    A document's shingles are its distinct sequences of ``width`` words, with A-Z lowercased; a shorter text is a single
    shingle. Sets with a Jaccard similarity of at least ``threshold`` form an edge, and each edge is found with a
    probability of at least ``recall``. A component is identified by its smallest id, and that document is kept.
    Null texts and texts without words match nothing. Null ids sort last, and ties on id are broken by key.
    Duplicate rows get the same result, other columns are dropped, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    keyed_docs = docs.select(
        text(), col("doc_id").cast("long"), document_key().alias("key")
    )
    ddl = "doc_id long, key binary, n_shingles long, fingerprint binary, signature array<int>, sketch binary"
    with Scratch(docs.sparkSession) as scratch:
        sketches = map_slices(keyed_docs, partial(_sketch_shingle_sets, width), ddl)
        sketches = scratch.table(
            sketches.withColumn("row", monotonically_increasing_id())
        )
        # Empty sets must not match each other, so use the document key as their fingerprint.
        rows = sketches.withColumn(
            "fingerprint", expr("if(n_shingles > 0, fingerprint, key)")
        )
        vertex_ids = scratch.table(
            rows.groupBy("fingerprint").agg(F.min("row").alias("vertex"))
        )
        rows = scratch.table(
            rows.join(vertex_ids, "fingerprint").drop(
                "fingerprint", "signature", "sketch"
            )
        )
        vertices = rows.where("row = vertex AND n_shingles > 0").select(
            "vertex", "key", "n_shingles"
        )

        # Signatures and tree nodes are nearly as large as the texts, so release them before shuffling the texts.
        with Scratch(docs.sparkSession) as tree_scratch:
            signatures = sketches.selectExpr("row AS vertex", "signature", "sketch")
            signatures = tree_scratch.table(
                signatures.join(vertices, "vertex", "left_semi")
            )
            scratch.release(sketches)
            groups = scratch.table(
                ChosenPathForest(
                    signatures.count(), threshold, recall, **tree_options
                ).groups(signatures, tree_scratch)
            )

        texts = (
            vertices.join(groups, "vertex", "left_semi")
            .join(keyed_docs, "key")
            .dropDuplicates(["key"])
        )
        num_slots = ceil(col("n_shingles") / _SHINGLES_PER_PLACE).alias("places")
        texts = scratch.table(texts.select("vertex", "text", "n_shingles", num_slots))
        comparator = _TileComparator(texts, threshold, width, chunk_size, scratch)

        rows = rows.join(comparator.components(groups), "vertex", "left").withColumn(
            "root", coalesce("root", "vertex")
        )
        representatives = scratch.table(
            rows.groupBy("root").agg(
                F.min(struct(doc_id_sort_key(), "key", "doc_id")).alias("keeper")
            )
        )
        columns = (
            "doc_id",
            "key",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "key = keeper.key AS kept",
        )
        return stored(rows.join(representatives, "root").selectExpr(*columns))


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, with all columns. Duplicate rows are dropped too."""
    key_column = unique_column_name(docs, "key")
    kept_keys = (
        find_near_duplicates(docs, **options)
        .where("kept")
        .select(col("key").alias(key_column))
    )
    return (
        docs.withColumn(key_column, document_key())
        .join(kept_keys, key_column, "left_semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _sketch_shingle_sets(
    width: int, texts: pa.Array, ids: pa.Array, keys: pa.Array
) -> list[Columns]:
    sets = shingle_sets(texts, width)
    offsets = sizes_to_offsets(sets.counts)
    hash_sums = np.column_stack(
        [
            np.diff(sizes_to_offsets(hashes)[offsets])
            for hashes in (sets.hashes, mix64(sets.hashes))
        ]
    )
    signatures = minhash_signatures(sets)
    fingerprints, sketches = (
        [row.tobytes() for row in rows]
        for rows in (hash_sums, signatures.astype(np.uint8))
    )
    return [
        (
            ids,
            keys,
            sets.counts,
            fingerprints,
            pa.FixedSizeListArray.from_arrays(signatures.ravel(), SIGNATURE_LENGTH),
            sketches,
        )
    ]


class _TileComparator:
    """Compares members of candidate groups (leader, vertex) using ``texts`` (vertex, text, n_shingles, places)."""

    def __init__(
        self,
        texts: DataFrame,
        threshold: float,
        width: int,
        chunk_size: int,
        scratch: Scratch,
    ) -> None:
        self._texts = texts
        self._chunk_size = chunk_size
        self._scratch = scratch
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._width = width

    def components(self, groups: DataFrame) -> DataFrame:
        members = groups.join(self._texts.drop("text"), "vertex")
        group_sizes = members.groupBy("leader").agg(
            F.count("*").alias("size"), self._chunks().alias("chunks")
        )
        members = self._scratch.table(
            members.join(self._scratch.table(group_sizes), "leader")
        )
        is_pivot = pmod(xxhash64("vertex"), col("size")) < _PIVOTS
        chunk_ids = when(is_pivot, _all_chunk_ids("chunks")).otherwise(
            array(_assign_chunk("chunks"))
        )
        edges = self._links(
            members.select("leader", "vertex", lit(0), explode(chunk_ids))
        )
        components = connected_components(edges, self._scratch)

        split_members = members.where("chunks > 1")
        if split_members.isEmpty():
            return components
        split_members = self._scratch.table(
            split_members.join(components, "vertex", "left").withColumn(
                "root", nvl("root", "vertex")
            )
        )
        return connected_components(
            components.union(self._links(self._against_outsiders(split_members))),
            self._scratch,
        )

    def _against_outsiders(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each member outside its group's largest component with all its possible matches."""
        component_sizes = members.groupBy("leader", "root").agg(
            F.sum("places").alias("places")
        )
        largest_root = F.max(struct("places", "root"))["root"].alias("main")
        outlier_chunks = ceil(
            (F.sum("places") - F.max("places")) / self._chunk_size
        ).alias("xs")
        disconnected_groups = self._scratch.table(
            component_sizes.groupBy("leader")
            .agg(largest_root, outlier_chunks)
            .where("xs > 0")
        )
        has_few_outliers = col("xs") <= _FEW_OUTER_CHUNKS
        dense_members = members.join(
            disconnected_groups.where(has_few_outliers), "leader"
        ).withColumnRenamed("chunks", "ys")
        tiles = _join_chunk_pairs(dense_members.where("root <> main"), dense_members)
        sparse_groups = disconnected_groups.where(~has_few_outliers).drop("xs")
        return (
            tiles
            if sparse_groups.isEmpty()
            else tiles.union(
                self._against_typical(members.join(sparse_groups, "leader"))
            )
        )

    def _against_typical(self, members: DataFrame) -> DataFrame:
        """Build tiles for groups with many outliers, pruning pairs that can't reach the threshold.

        At threshold t, both endpoints of an edge share at least a fraction t of their shingles with the group, and the
        smaller one at least 2t / (1 + t). Members that meet the higher bound are *typical*; two atypical members never
        need to be compared.
        """

        def has_min_overlap(min_ratio: Fraction) -> Column:
            return (
                col("shared") * min_ratio.denominator
                >= col("n_shingles") * min_ratio.numerator
            )

        members = self._scratch.table(
            self._with_shared(members).where(has_min_overlap(self._threshold))
        )
        outliers = members.where("root <> main")
        is_typical = has_min_overlap(2 / (1 + 1 / self._threshold))
        typical_tiles = _join_chunk_pairs(
            *self._with_grid(outliers.where(is_typical), members)
        )
        atypical_tiles = _join_chunk_pairs(
            *self._with_grid(outliers.where(~is_typical), members.where(is_typical))
        )
        return typical_tiles.union(atypical_tiles.withColumn("x", -1 - col("x")))

    def _with_shared(self, members: DataFrame) -> DataFrame:
        """Add ``shared``, the number of a member's shingles that also occur in another member of its group."""
        texts = self._with_texts(members).select("text", "leader", "vertex")
        shingles = map_slices(
            texts,
            partial(_list_shingles, self._width),
            "leader long, vertex long, shingle long",
        )
        shingle_counts = shingles.groupBy("leader", "shingle").agg(
            F.min("vertex").alias("vertex"), F.count("*").alias("holders")
        )
        unique_counts = (
            shingle_counts.where("holders = 1")
            .groupBy("leader", "vertex")
            .agg(F.count("*").alias("own"))
        )
        return members.join(unique_counts, ["leader", "vertex"], "left").withColumn(
            "shared", expr("n_shingles - nvl(own, 0)")
        )

    def _with_grid(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add each group's left (``xs``) and right (``ys``) chunk counts, keeping only groups present on both sides."""
        left_counts, right_counts = (
            side.groupBy("leader").agg(self._chunks()) for side in (left, right)
        )
        grid = self._scratch.table(
            left_counts.toDF("leader", "xs").join(
                right_counts.toDF("leader", "ys"), "leader"
            )
        )
        return left.join(grid, "leader"), right.join(grid, "leader")

    def _chunks(self) -> Column:
        return ceil(F.sum("places") / self._chunk_size)

    def _with_texts(self, members: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark sizes texts compressed and members before explode, and might broadcast either.
        return members.join(
            self._texts.select("vertex", "text").hint("merge"), "vertex"
        )

    def _links(self, placed: DataFrame) -> DataFrame:
        placed = placed.toDF("leader", "vertex", "x", "y").selectExpr(
            "xxhash64(leader, x, y) AS tile", "vertex"
        )
        tiles = self._with_texts(placed).select("tile", "vertex", "text")
        return map_groups(
            tiles,
            "tile",
            partial(_find_tile_edges, self._threshold, self._width),
            EDGE_SCHEMA,
            _TEXTS_PER_BATCH,
        )


def _join_chunk_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Assign members to tiles (x, y): the cross product of a group's ``xs`` left chunks and ``ys`` right chunks."""
    left_tiles = left.select(
        "leader", "vertex", _assign_chunk("xs"), _explode_chunk_ids("ys")
    )
    right_tiles = right.select(
        "leader", "vertex", _explode_chunk_ids("xs"), _assign_chunk("ys")
    )
    return left_tiles.union(right_tiles).toDF("leader", "vertex", "x", "y")


def _assign_chunk(count_column: str) -> Column:
    return pmod(xxhash64("leader", "vertex"), col(count_column))


def _all_chunk_ids(count_column: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_column) - 1)


def _explode_chunk_ids(count_column: str) -> Column:
    return explode(_all_chunk_ids(count_column))


def _list_shingles(
    width: int, texts: pa.Array, leaders: pa.Array, vertices: pa.Array
) -> list[Columns]:
    sets = shingle_sets(texts, width)
    doc_indices = sizes_to_segment_ids(sets.counts)
    return [(leaders.take(doc_indices), vertices.take(doc_indices), sets.hashes)]


def _find_tile_edges(
    threshold: Fraction, width: int, tiles: pa.Array, vertex: pa.Array, texts: pa.Array
) -> Columns:
    sets = shingle_sets(texts, width)
    vertices = vertex.to_numpy()
    offsets = sizes_to_offsets(sets.counts)
    roots = vertices.copy()
    for start, count in zip(*find_runs(tiles.to_numpy()), strict=True):
        sizes = sets.counts[start : start + count]
        intersections = _count_intersections(
            sets.hashes[offsets[start] : offsets[start + count]], sizes
        )
        is_edge = (
            intersections * threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * threshold.numerator
        )
        roots[start : start + count] = vertices[
            start + label_components(count, *np.triu(is_edge, 1).nonzero())
        ]
    is_non_root = roots != vertices
    return (
        np.maximum(vertices, roots)[is_non_root],
        np.minimum(vertices, roots)[is_non_root],
    )


def _count_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from the incidence matrix of shared elements."""
    element_ids = factorize(hashes)[0]
    is_shared = np.bincount(element_ids) > 1
    rows = sizes_to_segment_ids(sizes)[is_shared[element_ids]]
    columns = (is_shared.cumsum() - 1)[element_ids[is_shared[element_ids]]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(sizes), min(num_shared - start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
