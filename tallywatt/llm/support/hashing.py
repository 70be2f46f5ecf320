"""Vectorised 64-bit hashes. They are signed, to match Spark's longs, and deterministic across machines."""

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return the hash of an ordered pair."""
    return mix64(first * GOLDEN_GAMMA + second)


def minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers for MinHash. Each defines a different permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1) * GOLDEN_GAMMA) | 1


def sliding_int64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset, including the end offset, as a zero-padded int64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each byte span by summing its 64-bit words, each mixed with its distance from the end of the span."""
    words = sliding_int64_view(data)

    def hash_words(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            remaining + (seed << 32),
            words[offsets] & BYTE_MASKS[np.minimum(remaining, 8)],
        )

    hashes = hash_words(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_words = (ends[long_spans] - starts[long_spans] - 1) >> 3
    segment_starts = np.cumsum(extra_words) - extra_words
    offsets = (starts[long_spans] - 8 * segment_starts).repeat(
        extra_words
    ) + 8 * np.arange(1, extra_words.sum() + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_words(offsets, ends[long_spans].repeat(extra_words) - offsets),
        segment_starts,
    )
    return hashes


def sliding_reduce(
    values: np.ndarray,
    width: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes, by merging ranges that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered += step
    return values
