"""Merkle trees over ranked leaves, with each node labelled by the interval of ranks it covers.

Intervals are nested, so a node's ancestors are the nodes whose intervals contain its own, and its siblings cover the
rest of its parent's interval. A node at level L covers at most ``fan_in ** L`` ranks. Bucketing each level by that
width turns the containment range join into an equi-join with only a few candidates per join key.

Levels are processed in groups called *bands*. The bottom-up pass builds each band in one shuffle. In the top-down
pass, a node joins only to its ancestors within the band and inherits the rest of its proof from the highest one. This
limits skew: no node, including a root, is joined to more than ``fan_in ** band_levels`` others.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tallywatt.llm.support.scratch import Scratch

PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


def hash_digests(digests: Column) -> Column:
    """Return the SHA-256 of the concatenated hex digests."""
    return sha2(array_join(digests, ""), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and its Merkle proof."""

    def apply_step(digest: Column, step: Column) -> Column:
        return hash_digests(concat(step["left"], array(digest), step["right"]))

    return when(leaf.isNotNull(), aggregate(proof, leaf, apply_step))


def flatten_proof(proof: Column) -> Column:
    """Return all digests in a proof, ordered bottom-up and left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


class MerkleForest:
    """Merkle trees over materialized ``leaves`` with ``rank``, ``digest`` and a rank range ``[tree_lo, tree_hi)``.

    Each group of ``fan_in`` consecutive nodes gets a parent, as does a partial last group, until one root remains.
    """

    def __init__(
        self, leaves: DataFrame, fan_in: int, band_levels: int, scratch: Scratch
    ) -> None:
        self._fan_in = fan_in
        self._band_levels = band_levels
        self._scratch = scratch
        self._leaves = leaves.selectExpr(
            "tree_lo", "tree_hi", "0 AS level", "rank AS lo", "rank + 1 AS hi", "digest"
        )
        max_leaves = leaves.agg(expr("max(tree_hi - tree_lo)")).first()[0] or 0
        self._bands: list[tuple[range, DataFrame, DataFrame]] = []
        nodes, base_level = self._leaves, 0
        while fan_in**base_level < max_leaves:
            base_nodes = nodes.where((col("level") == base_level) & ~_is_root())
            levels = range(base_level + 1, base_level + band_levels + 1)
            nodes = scratch.table(self._band_above(base_nodes, levels))
            self._bands.append((levels, base_nodes, nodes))
            base_level += band_levels

    def roots(self) -> DataFrame:
        """Return the ``level``, ``lo``, ``hi`` and ``digest`` of each root. A single leaf is its own root."""
        tables = [self._leaves, *(nodes for *_, nodes in self._bands)]
        root_dfs = (
            nodes.where(_is_root()).select("level", "lo", "hi", "digest")
            for nodes in tables
        )
        return reduce(DataFrame.union, root_dfs)

    def proofs(self, roots: DataFrame) -> DataFrame:
        """Return each ``rank``'s ``proof`` and root digest (``top``), appending the ``proof`` given in ``roots``."""
        root_proofs = known_proofs = roots.selectExpr(
            "level", "lo", "proof", "digest AS top"
        )
        for levels, base_nodes, nodes in reversed(self._bands):
            base_proofs = self._climb(
                base_nodes, nodes.join(known_proofs, ["level", "lo"], "left"), levels
            )
            known_proofs = root_proofs.union(
                self._scratch.table(base_proofs) if levels.start > 1 else base_proofs
            )
        return known_proofs.where("level = 0").selectExpr("lo AS rank", "proof", "top")

    def _band_above(self, base_nodes: DataFrame, levels: range) -> DataFrame:
        """Build the nodes for ``levels``, each with the intervals and digests of its ``children``."""
        block_id = expr(f"(lo - tree_lo) div {self._fan_in ** levels[-1]}")
        sorted_nodes = sort_array(collect_list(struct("lo", "hi", "digest"))).alias(
            f"nodes_{levels.start - 1}"
        )
        blocks = base_nodes.groupBy("tree_lo", "tree_hi", block_id).agg(sorted_nodes)
        level_exprs = []
        for level in levels:
            child_col = f"nodes_{level - 1}"
            groups_expr = f"transform(sequence(1, size({child_col}), {self._fan_in}), at -> slice({child_col}, at, {self._fan_in}))"
            blocks = blocks.withColumn(f"runs_{level}", expr(groups_expr))
            blocks = blocks.withColumn(
                f"nodes_{level}", transform(f"runs_{level}", _build_parent_node)
            )
            label_expr = f"(node, children) -> ({level} AS level, node, children)"
            level_exprs.append(f"zip_with(nodes_{level}, runs_{level}, {label_expr})")
        nodes = blocks.selectExpr(
            "tree_lo", "tree_hi", f"inline(concat({', '.join(level_exprs)}))"
        )
        has_multiple_nodes_below = col("tree_hi") - col("tree_lo") > self._width(
            col("level") - 1, levels
        )
        return nodes.where(has_multiple_nodes_below).select(
            "tree_lo", "tree_hi", "level", "node.*", "children"
        )

    def _climb(
        self, base_nodes: DataFrame, ancestors: DataFrame, levels: range
    ) -> DataFrame:
        """Compute proofs for the nodes directly below a band from the proofs of the band's highest nodes."""

        def to_bucket(rank: Column) -> Column:
            return call_function("div", rank, self._width(col("level"), levels))

        lookups = base_nodes.select(
            col("lo").alias("own_lo"),
            col("hi").alias("own_hi"),
            explode(lit(list(levels))),
        )
        lookups = lookups.withColumnRenamed("col", "level").withColumn(
            "bucket", to_bucket(col("own_lo"))
        )
        candidates = ancestors.withColumn(
            "bucket", explode(sequence(to_bucket(col("lo")), to_bucket(col("hi") - 1)))
        )
        ancestor_pairs = lookups.join(candidates, ["level", "bucket"]).where(
            "lo <= own_lo AND own_hi <= hi"
        )
        left = F.filter("children", lambda child: child["hi"] <= col("own_lo"))[
            "digest"
        ].alias("left")
        right = F.filter("children", lambda child: child["lo"] >= col("own_hi"))[
            "digest"
        ].alias("right")
        steps = concat(array(struct(left, right)), coalesce("proof", array())).alias(
            "steps"
        )
        proof = flatten(sort_array(collect_list(struct("level", steps)))["steps"])
        base_proofs = ancestor_pairs.groupBy("own_lo").agg(
            proof.alias("proof"), F.max("top").alias("top")
        )
        return base_proofs.selectExpr(
            f"{levels.start - 1} AS level", "own_lo AS lo", "proof", "top"
        )

    def _width(self, level: Column, levels: range) -> Column:
        """Return the maximum number of ranks a node at ``level`` covers, for levels up to the top of the band."""
        return lit([self._fan_in**height for height in range(levels.stop)])[level]


def _is_root() -> Column:
    return expr("lo = tree_lo AND hi = tree_hi")


def _build_parent_node(run: Column) -> Column:
    lo = array_min(run["lo"])
    hi = array_max(run["hi"])
    return struct(
        lo.alias("lo"), hi.alias("hi"), hash_digests(run["digest"]).alias("digest")
    )
