"""Line normalization, and the pair of Bloom filters that detects candidate duplicate lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatt.llm.support.arrays import find_runs
from tallywatt.llm.support.hashing import combine_hashes
from tallywatt.llm.support.sketches import DuplicateSketch
from tallywatt.llm.support.texts import WHITE_SPACE, Spans

# These settings give a false positive rate of about 0.5% for unique lines.
BITS_PER_LINE = 16
_NUM_HASHES = 3


def normalize_lines(lines: Spans) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim(lines.strings(), WHITE_SPACE))


@dataclass(frozen=True)
class BloomFilterPair(DuplicateSketch):
    """Once-seen and twice-seen Bloom filters with the same size and hash functions."""

    bits_per_line: int = BITS_PER_LINE

    @property
    def cells(self) -> int:
        return self.bits_per_line * max(self.expected, 1)

    def cells_of(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [
            combine_hashes(hashes, probe) % self.cells for probe in range(_NUM_HASHES)
        ]

    def merge(
        self, blocks: np.ndarray, cells: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        once_seen, twice_seen = np.zeros((2, self.shard_cells), bool)
        for start, size in zip(*find_runs(blocks), strict=True):
            bit_indices = cells[start : start + size]
            twice_seen[bit_indices] |= once_seen[bit_indices] | (
                hits[start : start + size] > 1
            )
            once_seen[bit_indices] = True
        return twice_seen
