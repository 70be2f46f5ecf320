"""A Merkle manifest: one root digest that commits to a whole dataset, plus an inclusion proof for each document.

Each source has a tree over its documents, and a top-level tree combines their roots (*subroots*), so changing one
source does not affect the other subroots. Texts are hashed map-side; only digests and ranks are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
)

from tallywatt.llm.hash_forest import PROOF_TYPE, MerkleForest, compute_root_from_proof
from tallywatt.llm.support.ranks import with_rank
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.operators.joins import fits_broadcast

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RANKS_PER_BUCKET = 1 << 16


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row. Each field is encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


@dataclass(frozen=True)
class Manifest:
    """A dataset manifest. ``entries`` has one row per document: doc_id, source, rank, leaf, subroot, root and proof.

    A proof lists the ``left`` and ``right`` sibling digests at each level of the path from the leaf to the root.
    """

    entries: DataFrame
    fields: Sequence[str] = DOCUMENT_FIELDS

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        fan_in: int = 3,
        band_levels: int = 5,
    ) -> Self:
        """Build a manifest over ``fields`` and write its entries to a new directory, by default in shared storage.

        Sources are sorted by UTF-8 bytes, nulls first, and their documents by ``doc_id``, nulls last. Ties are broken
        by digest, and each duplicate row gets its own leaf. Null and empty fields hash differently, and texts are
        never truncated. Other columns are ignored. Empty input gives no entries and no root. ``band_levels`` trades
        the number of shuffles against group size and doesn't affect the result.
        """
        if fan_in < 2 or band_levels < 1:
            raise ValueError(
                "A node joins two others at least, and a band has one level at least"
            )
        if not {"doc_id", "source"} <= set(fields):
            raise ValueError(
                "doc_id and source place a leaf, so they must be among its fields"
            )
        leaves = docs.select(
            "doc_id", col("source").cast("string"), leaf_digest(fields).alias("digest")
        )
        with Scratch(docs.sparkSession) as scratch:
            # Materialize the leaves first: sorting samples its input, which would hash every text twice.
            sort_order = [asc_nulls_first("source"), asc_nulls_last("doc_id"), "digest"]
            leaves = scratch.table(
                _with_source_bounds(
                    with_rank(scratch.table(leaves), sort_order, scratch), scratch
                )
            )
            source_trees = MerkleForest(leaves, fan_in, band_levels, scratch)

            subroots = with_rank(source_trees.roots(), ["lo"], scratch)
            top_leaves = subroots.selectExpr(
                "rank", "digest", "0L AS tree_lo", f"{subroots.count()}L AS tree_hi"
            )
            top_tree = MerkleForest(top_leaves, fan_in, band_levels, scratch)
            subroot_proofs = top_tree.proofs(
                top_tree.roots().withColumn("proof", array().cast(PROOF_TYPE))
            )
            subroots = scratch.table(subroots.join(subroot_proofs, "rank"))

            root = (
                lit(subroots.agg(F.max("top")).first()[0]).cast("string").alias("root")
            )
            entries = leaves.join(source_trees.proofs(subroots), "rank").select(
                "doc_id",
                "source",
                "rank",
                col("digest").alias("leaf"),
                col("top").alias("subroot"),
                root,
                "proof",
            )
            return cls(stored(entries, path), fields)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, fields: Sequence[str] = DOCUMENT_FIELDS
    ) -> Self:
        """Load a manifest from ``path``. ``fields`` must match those it was built with."""
        return cls(spark.read.parquet(path), fields)

    @property
    def root(self) -> str | None:
        """The root digest to publish, or None if the manifest is empty."""
        return next((entry.root for entry in self.entries.select("root").head(1)), None)

    def verify(self, docs: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Verify a copy of the dataset, returning the entries with ``found_leaf``, ``folded_root`` and ``verified``.

        The root is recomputed from the copy's leaf and the entry's proof. It must match the entry's root, or
        ``trusted_root`` if the manifest itself is untrusted. Entries missing from the copy get nulls and fail
        verification. Among rows with the same id, identical rows are matched first, and the remaining entries get
        the smallest unmatched leaf.
        """
        with Scratch(docs.sparkSession) as scratch:
            leaf_counts = scratch.table(self._tally(docs))
            unmatched = (
                leaf_counts.where("found > listed")
                .groupBy("id")
                .agg(F.min("leaf").alias("other_leaf"))
            )
            joined = self.entries.select("rank", "leaf").join(
                leaf_counts.join(unmatched, "id", "left"), "leaf"
            )
            found_leaves = stored(
                joined.selectExpr(
                    "rank",
                    "IF(rank - first_rank < found, leaf, other_leaf) AS found_leaf",
                )
            )
        recomputed = self.entries.join(found_leaves, "rank").withColumn(
            "folded_root", compute_root_from_proof(col("found_leaf"), col("proof"))
        )
        expected_root = col("root") if trusted_root is None else lit(trusted_root)
        return recomputed.select(
            *self.entries.columns, "found_leaf", "folded_root"
        ).withColumn("verified", col("folded_root").eqNullSafe(expected_root))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf`` and the number of extra ``copies`` for rows added or modified in ``docs``."""
        extra_rows = self._tally(docs).where("found > listed")
        return extra_rows.selectExpr("id.doc_id", "leaf", "found - listed AS copies")

    def changes_since(self, earlier: Self) -> DataFrame:
        """Return each changed ``doc_id`` with its ``change`` type: ``added``, ``removed`` or ``altered``.

        Only the manifests are read. ``rows_added`` and ``rows_removed`` count duplicate rows individually, and null
        ids are grouped together. A document that moves to another source counts as altered. Either manifest may be
        empty. Raises ``ValueError`` if their ``fields`` differ.
        """
        if list(self.fields) != list(earlier.fields):
            raise ValueError("Leaves over different fields can't be compared")
        new, old = (
            manifest.entries.select("doc_id", "leaf", "subroot")
            for manifest in (self, earlier)
        )
        signed_entries = _filter_changed_sources(
            new.withColumn("sign", lit(1)).union(old.withColumn("sign", lit(-1)))
        )
        deltas = (
            signed_entries.groupBy("doc_id", "leaf")
            .agg(F.sum("sign").alias("copies"))
            .where("copies <> 0")
        )
        counts = expr("sum(greatest(copies, 0)) AS rows_added"), expr(
            "sum(greatest(-copies, 0)) AS rows_removed"
        )
        change_type = "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'altered' END"
        return (
            deltas.groupBy("doc_id")
            .agg(*counts)
            .withColumn("change", expr(change_type))
        )

    def _tally(self, docs: DataFrame) -> DataFrame:
        """Count each row in the manifest and in ``docs``. The id is wrapped in a struct to make joins null-safe."""
        manifest_rows = self.entries.select("doc_id", "leaf", "rank")
        combined = manifest_rows.union(
            docs.select("doc_id", leaf_digest(self.fields), lit(None))
        )
        return combined.groupBy(struct("doc_id").alias("id"), "leaf").agg(
            F.min("rank").alias("first_rank"),
            count("rank").alias("listed"),
            count_if(isnull("rank")).alias("found"),
        )


def _filter_changed_sources(signed_entries: DataFrame) -> DataFrame:
    """Drop unchanged sources before the shuffle. If there are too many to broadcast, their leaves cancel out later."""
    in_both = (F.min("sign") < F.max("sign")).alias("in_both")
    unchanged = stored(
        signed_entries.groupBy("subroot")
        .agg(in_both)
        .where("in_both")
        .select("subroot")
    )
    # A digest is up to twice the string length that the size estimate assumes.
    if not fits_broadcast(unchanged, 2 * unchanged.count()):
        return signed_entries
    return signed_entries.join(broadcast(unchanged), "subroot", "left_anti")


def _with_source_bounds(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the rank range of each leaf's source. The join key is bucketed by rank to avoid skew on large sources."""
    bucket_key = struct("source", expr(f"rank div {_RANKS_PER_BUCKET} AS number"))
    bucketed = leaves.withColumn("stretch", bucket_key)
    source_window = Window.partitionBy("stretch.source")
    buckets = bucketed.groupBy("stretch").agg(
        F.min("rank").alias("lo"), (F.max("rank") + 1).alias("hi")
    )
    bounds = buckets.withColumns(
        {
            "tree_lo": F.min("lo").over(source_window),
            "tree_hi": F.max("hi").over(source_window),
        }
    )
    return bucketed.join(scratch.table(bounds.drop("lo", "hi")), "stretch").drop(
        "stretch"
    )
