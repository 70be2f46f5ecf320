"""Distributed sketches for detecting duplicate hashes, sized to the corpus and never held on a single node.

A sketch small enough to broadcast saturates after a few gigabytes of input and then flags everything, so the cells
are sharded instead. Each block sketches its own hashes and sends the cells it set, delta-encoded, to their shards.
Each shard merges these partial sketches and tells each block which of its cells were hit more than once.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywatt.llm.support.arrays import find_runs
from tallywatt.llm.support.blocks import DocumentBlock, BlockPartitioner
from tallywatt.llm.support.parcels import (
    Parcel,
    ShuffleRouter,
    apply_by_target,
    unpack_with_origins,
)


@dataclass(frozen=True)
class DuplicateSketch(ABC):
    """Base class for sketches sized for about ``expected`` hashes.

    A poor estimate affects the false positive rate but never causes false negatives.
    """

    expected: int
    shard_cells: int = 1 << 23

    @property
    @abstractmethod
    def cells(self) -> int:
        """The total number of cells."""

    @abstractmethod
    def cells_of(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the cell index of every hash, as one array per hash function."""

    @abstractmethod
    def merge(
        self, block_ids: np.ndarray, cells: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        """Merge a shard's partial sketches into a mask of the cells that were hit more than once.

        The partial sketches are concatenated: each block's distinct ``cells``, with their ``hits`` capped at two.
        """

    def build(
        self, blocks: BlockPartitioner, hash_fn: Callable[[DocumentBlock], np.ndarray]
    ) -> DataFrame:
        """Build the sketch and return each block's duplicate cells as messages for the next pass."""
        shard_router = ShuffleRouter(self.cells // self.shard_cells + 1)
        block_router = ShuffleRouter(blocks.count)
        partials = blocks.visit(
            lambda block: self._partials(shard_router, block.number, hash_fn(block))
        )
        return block_router.carry(
            apply_by_target(
                partial(self._shares, block_router), shard_router.carry(partials)
            )
        )

    def suspects(self, hashes: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Return the indices of a block's hashes that may occur more than once in the corpus."""
        shard_ids, deltas = unpack_with_origins(messages, 1)
        repeated = pa.array(
            shard_ids * self.shard_cells + _delta_decode(deltas, shard_ids)
        )
        indices = np.arange(len(hashes))
        for cells in self.cells_of(hashes):
            indices = indices[
                pc.is_in(cells[indices], repeated).to_numpy(zero_copy_only=False)
            ]
        return indices

    def _partials(
        self, router: ShuffleRouter, block_id: int, hashes: np.ndarray
    ) -> Iterator[Parcel]:
        hit_cells = np.sort(np.concatenate(self.cells_of(hashes)))
        run_starts, counts = find_runs(hit_cells)
        shard_ids, cells = np.divmod(hit_cells[run_starts], self.shard_cells)
        return router.deal(
            shard_ids, block_id, _delta_encode(cells, shard_ids), np.minimum(counts, 2)
        )

    def _shares(
        self, router: ShuffleRouter, shard_id: int, partials: pa.Table
    ) -> Iterator[Parcel]:
        block_ids, deltas, hits = unpack_with_origins(partials, 2)
        cells = _delta_decode(deltas, block_ids)
        is_repeated = self.merge(block_ids, cells, hits)[cells]
        return router.deal(
            block_ids[is_repeated],
            shard_id,
            _delta_encode(cells[is_repeated], block_ids[is_repeated]),
        )


def _delta_encode(cells: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Delta-encode cell indices, restarting from 0 in each group."""
    deltas = np.diff(cells, prepend=0)
    group_starts = find_runs(group_ids)[0]
    deltas[group_starts] = cells[group_starts]
    return deltas


def _delta_decode(deltas: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    sums, (group_starts, sizes) = deltas.cumsum(), find_runs(group_ids)
    sums -= (sums[group_starts] - deltas[group_starts]).repeat(sizes)
    return sums
