"""Find candidate groups of similar sets using the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed-length MinHash *signature*. A tree starts with all sets in its root node. Each node
samples one or two signature positions and has a child per distinct token at those positions, so the probability that
two sets share a child depends on their similarity. Small nodes are compared exhaustively, as are *dense* nodes, whose
members are so similar that branching would only duplicate them. Independent trees are added to reach the target recall.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    lit,
    min_by,
    size,
    xxhash64,
)

from tallywatt.llm.support.arrays import (
    factorize,
    sizes_to_offsets,
    find_runs,
    label_components,
)
from tallywatt.llm.support.hashing import combine_hashes, mix64, minhash_multipliers
from tallywatt.llm.support.scratch import Scratch
from tallywatt.llm.support.tasks import Columns, map_groups, map_slices
from tallywatt.llm.support.texts import Shingles

SIGNATURE_LENGTH = 128

# A pair is pruned only if its signature similarity is more than this many standard deviations below the threshold.
_MARGIN = 5.5
# A node is dense if its members' mean similarity reaches this fraction of the threshold.
_DENSE_NODE_FRACTION = 0.75
_MEMBER_SAMPLE_SIZE = 8


def minhash_signatures(shingles: Shingles) -> np.ndarray:
    """Return one MinHash signature per set, with a 32-bit token per permutation. Empty sets get all zeros."""
    tokens = np.zeros((SIGNATURE_LENGTH, len(shingles.counts)), np.int32)
    is_nonempty = shingles.counts > 0
    starts = sizes_to_offsets(shingles.counts)[:-1][is_nonempty]
    permuted = np.empty_like(shingles.hashes)
    for row, multiplier in zip(
        tokens, minhash_multipliers(SIGNATURE_LENGTH), strict=True
    ):
        row[is_nonempty] = np.minimum.reduceat(
            np.multiply(shingles.hashes, multiplier, out=permuted), starts
        )
    return tokens.T


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest over ``sets`` sets. The subtree of a node with up to ``task_size`` members is built in a single task."""

    sets: int
    threshold: float
    recall: float
    leaf_size: int = 32
    task_size: int = 20_000

    @property
    def depth(self) -> int:
        """The maximum tree depth. Nodes that are still large at this depth are treated as dense."""
        return max(2, math.ceil(math.log2(max(self.sets, 1) / self.leaf_size)))

    @property
    def second_branch(self) -> float:
        """The probability of sampling a second position, set so a pair at the threshold shares one child on average."""
        return min(1 / self.threshold - 1, 1)

    @cached_property
    def trees(self) -> int:
        """The number of trees needed for a pair at the threshold to collide at maximum depth with the target recall.

        This is the worst case. Most pairs collide in a small node at the first level and are almost never missed.
        """
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SIGNATURE_LENGTH - match_counts)
        )
        collision_prob = np.ones(SIGNATURE_LENGTH + 1)
        for _ in range(self.depth):
            branch_prob = collision_prob * match_counts / SIGNATURE_LENGTH
            collision_prob = 1 - (1 - branch_prob) * (
                1 - self.second_branch * branch_prob
            )
        for num_trees in range(1, 10_000):
            if match_pmf @ (1 - collision_prob) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            f"No forest reaches a recall of {self.recall} at a similarity of {self.threshold}"
        )

    def groups(self, signatures: DataFrame, scratch: Scratch) -> DataFrame:
        """Return candidate groups (leader, vertex) for exact comparison, given rows of (vertex, signature, sketch).

        A sketch keeps one byte per token, which is enough to distinguish the members of a small node. The leader is the
        group's smallest vertex. Groups with the same leader are merged, so a cluster isn't compared once per tree.
        """
        roots = array(*map(lit, mix64(np.arange(1, self.trees + 1)).tolist()))
        parents = signatures.select("signature", "vertex", roots)
        candidates = []
        for level in range(1, self.depth + 1):
            members = scratch.table(
                map_slices(parents, self._branch_rows, "node long, vertex long")
            )
            sizes = scratch.table(
                members.groupBy("node")
                .agg(F.count("*").alias("size"))
                .where("size > 1")
            )
            is_large = col("size") > self.task_size
            small_nodes, large_nodes = (
                members.join(sizes.where(size_filter), "node")
                .join(signatures, "vertex")
                .select("node", "vertex", token_col)
                for size_filter, token_col in (
                    (~is_large, "sketch"),
                    (is_large, "signature"),
                )
            )
            small_nodes = small_nodes.withColumn("level", lit(level))
            candidates.append(
                map_groups(
                    small_nodes,
                    "node",
                    self._grow_subtrees,
                    "leader long, vertex long",
                    self.task_size,
                )
            )
            if sizes.where(is_large).isEmpty():
                break
            large_nodes = scratch.table(large_nodes)
            dense_nodes = scratch.table(self._crowds(large_nodes, level))
            candidates.append(
                large_nodes.join(dense_nodes, "node").select("leader", "vertex")
            )
            parents = large_nodes.join(dense_nodes, "node", "left_anti").select(
                "signature", "vertex", array("node")
            )
        return reduce(DataFrame.union, candidates).distinct()

    def _crowds(self, members: DataFrame, level: int) -> DataFrame:
        """Find the dense nodes among those too large for one task. Sampling suffices, since errors only cost time."""
        samples = [
            min_by("signature", xxhash64("node", "vertex", lit(seed)))
            for seed in range(_MEMBER_SAMPLE_SIZE)
        ]
        match_count = sum(
            size(array_intersect(left, right))
            for left, right in zip(samples, samples[1:], strict=False)
        )
        is_dense = (match_count >= self._crowd_tokens * (len(samples) - 1)) | lit(
            level == self.depth
        )
        nodes = members.groupBy("node").agg(
            F.min("vertex").alias("leader"), is_dense.alias("is_crowd")
        )
        return nodes.where("is_crowd")

    @property
    def _crowd_tokens(self) -> float:
        return _DENSE_NODE_FRACTION * self.threshold * SIGNATURE_LENGTH

    def _branch(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign members to child nodes. A node's id is a hash of its path and seeds its position sampling."""
        has_second_branch = (
            combine_hashes(nodes, 0) % 2**32 < self.second_branch * 2**32
        )
        branches = np.concatenate(
            [combine_hashes(nodes, 1), combine_hashes(nodes[has_second_branch], 2)]
        )
        rows = np.concatenate([rows, rows[has_second_branch]])
        return combine_hashes(branches, tokens[rows, branches % SIGNATURE_LENGTH]), rows

    def _branch_rows(
        self, signatures: pa.ListArray, vertices: pa.Array, parents: pa.ListArray
    ) -> list[Columns]:
        rows = np.arange(len(vertices)).repeat(parents.value_lengths())
        tokens = signatures.flatten().to_numpy().reshape(-1, SIGNATURE_LENGTH)
        nodes, rows = self._branch(parents.flatten().to_numpy(), rows, tokens)
        return [(nodes, vertices.take(rows))]

    def _grow_subtrees(
        self,
        node_ids: pa.Array,
        vertex_ids: pa.Array,
        sketches: pa.Array,
        levels: pa.Array,
    ) -> Columns:
        nodes = node_ids.to_numpy()
        vertices = vertex_ids.to_numpy()
        tokens = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            -1, SIGNATURE_LENGTH
        )
        rows, candidates = np.arange(len(nodes)), []
        for level in range(levels[0].as_py(), self.depth + 1):
            order = np.lexsort((combine_hashes(nodes, vertices[rows]), nodes))
            nodes, rows = nodes[order], rows[order]
            starts, sizes = find_runs(nodes)
            in_leaf = (sizes <= self.leaf_size).repeat(sizes)
            candidates.append(
                self._compare_leaves(
                    nodes[in_leaf], vertices[rows[in_leaf]], tokens[rows[in_leaf]]
                )
            )

            adjacent_matches = (tokens[rows] == tokens[np.roll(rows, -1)]).sum(axis=1)
            is_dense = np.add.reduceat(
                adjacent_matches, starts
            ) >= self._crowd_tokens * (sizes - 1)
            in_dense_node = (is_dense | (level == self.depth)).repeat(sizes) & ~in_leaf
            leaders = np.minimum.reduceat(vertices[rows], starts).repeat(sizes)
            candidates.append((leaders[in_dense_node], vertices[rows[in_dense_node]]))

            should_branch = ~(in_leaf | in_dense_node)
            nodes, rows = self._branch(
                nodes[should_branch], rows[should_branch], tokens
            )
        leaders, members = np.hstack(candidates)
        unique_indices = factorize(combine_hashes(mix64(leaders), members))[1]
        return leaders[unique_indices], members[unique_indices]

    def _compare_leaves(
        self, nodes: np.ndarray, vertices: np.ndarray, tokens: np.ndarray
    ) -> Columns:
        """Compare signatures pairwise within each leaf, and return the connected components of the candidate pairs."""
        min_matches = SIGNATURE_LENGTH * self.threshold - _MARGIN * math.sqrt(
            SIGNATURE_LENGTH * self.threshold * (1 - self.threshold)
        )
        left = np.arange(len(nodes))
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, self.leaf_size):
            left = left[left + offset < len(nodes)]
            left = left[nodes[left] == nodes[left + offset]]
            candidates = left[
                (tokens[left] == tokens[left + offset]).sum(axis=1) >= min_matches
            ]
            pairs.append((candidates, candidates + offset))
        components = label_components(len(nodes), *np.hstack(pairs))
        leaders = vertices.copy()
        np.minimum.at(leaders, components, vertices)
        is_non_singleton = np.bincount(components)[components] > 1
        return leaders[components[is_non_singleton]], vertices[is_non_singleton]
