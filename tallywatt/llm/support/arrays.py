"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.arange(len(sizes)).repeat(sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys as integers in order of appearance. Return each key's code and each code's first index."""
    codes = pd.factorize(keys)[0]
    return codes, find_runs(np.maximum.accumulate(codes))[0]


def lookup_indices(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One place, always the same, at which each wanted hash is among the keys, or -1.

    Leading bits address a table directly. Only the few keys that another has pushed out of it need a hash table.
    """
    if not len(keys):
        return np.full(len(wanted), -1)
    table, _, displaced = _build_hash_table(keys)
    indices = table.take(wanted >> _slot_shift(keys))
    collisions = np.flatnonzero((indices >= 0) & (keys.take(indices) != wanted))
    codes, first_indices = factorize(np.append(keys[displaced], wanted[collisions]))
    indices[collisions] = np.append(displaced, -1).take(
        first_indices[codes[len(displaced) :]], mode="clip"
    )
    return indices


def lookup_indices_prefiltered(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Like :func:`lookup_indices`, but prefilter ``keys`` with a bitmap, which is faster if most have no match."""
    if not 0 < len(wanted) < len(keys):
        return lookup_indices(wanted, keys)
    shift = _slot_shift(keys)
    is_wanted = np.zeros(1 << 64 - shift, bool)
    is_wanted[wanted >> shift] = True
    candidates = np.flatnonzero(is_wanted.take(keys >> shift))
    return np.append(candidates, -1).take(lookup_indices(wanted, keys.take(candidates)))


def representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each hash to the index of one of its occurrences. Equal hashes get the same index."""
    _, indices, displaced = _build_hash_table(keys)
    codes, first_indices = factorize(keys.take(displaced))
    indices[displaced] = displaced.take(first_indices).take(codes)
    return indices


def _slot_shift(keys: np.ndarray) -> int:
    return 63 - len(keys).bit_length()


def _build_hash_table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slot-to-index table, the index stored in each key's slot, and the indices of displaced keys."""
    shift = _slot_shift(keys)
    indices = np.arange(len(keys), dtype=np.int32)
    table = np.full(1 << 64 - shift, -1, np.int32)
    slots = keys >> shift
    table[slots] = indices
    occupants = table.take(slots)
    overwritten = np.flatnonzero(occupants != indices)
    return (
        table,
        occupants,
        overwritten[keys.take(occupants.take(overwritten)) != keys.take(overwritten)],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the (start, length) of consecutive slices, each exceeding ``limit`` by at most its last item."""
    starts, lengths = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return zip(starts.tolist(), lengths.tolist(), strict=True)


def label_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component, given edges ``left`` to ``right``."""
    root = np.arange(num_vertices)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root
