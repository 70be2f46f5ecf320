"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

A suffix's *context* starts as its first symbol and grows into its longest Lyndon prefix. Suffixes with equal contexts
form a group, which owns a range of slots in the suffix array and uses the first slot as its id.

1. Process groups in descending order. Each member's context is appended to that of its previous smaller suffix,
   which moves from its group to a new group directly above it.
2. Emit groups in ascending order. Members differ only in what follows their common Lyndon prefix, which is a
   suffix from a smaller group whose rank is already known.

Every suffix is processed once and promotes at most one other. Many strings are sorted in lockstep, one group per
string at a time, so that the work is vectorised.
"""

from typing import NamedTuple

import numpy as np

from tallywatt.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)


class _GroupBatch(NamedTuple):
    """The members and slots of a batch of groups.

    A member is its context repeated one or more times, followed by the suffix at ``rest``. ``tier`` is a sort key
    that orders members by group and repeat count.
    """

    members: np.ndarray
    slots: np.ndarray
    tier: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a suffix array for each concatenated string, and return them concatenated as indices into ``symbols``."""
    num_symbols = len(symbols)
    # Position ``num_symbols`` is a sentinel for the empty suffix of every string.
    rank = np.full(num_symbols + 1, -1)
    suffixes = np.empty(num_symbols, np.int64)
    for batch in reversed(_process_groups_descending(symbols, sizes[sizes > 0])):
        sorted_members = batch.members[
            (batch.tier * (num_symbols + 1) + rank[batch.rest]).argsort(kind="stable")
        ]
        suffixes[batch.slots], rank[sorted_members] = sorted_members, batch.slots
    return suffixes


def _process_groups_descending(
    symbols: np.ndarray, sizes: np.ndarray
) -> list[_GroupBatch]:
    sentinel = len(symbols)
    offsets = sizes_to_offsets(sizes)
    groups = _SuffixGroups(symbols, sizes)
    # The unprocessed suffixes of a string form a linked list. All processed suffixes are greater than they are,
    # so a member's predecessor is either in its own group or its previous smaller suffix.
    prev_links = np.arange(-1, sentinel)
    next_links = np.arange(1, sentinel + 2)
    prev_links[offsets[:-1]] = next_links[offsets[1:] - 1] = sentinel

    batches = []
    string_starts = offsets[:-1]
    group_ends = offsets[1:]
    while len(group_ends):
        group_ids = groups.ending_at[group_ends]
        members = groups.members(group_ids)
        predecessors = prev_links[members]
        is_head = np.ones(len(members), bool)
        is_head[1:] = predecessors[1:] != members[:-1]
        heads, repeats = find_runs(is_head.cumsum())
        prev_smaller = predecessors[heads]
        rest = next_links[members[heads + repeats - 1]]
        next_links[prev_smaller], prev_links[rest] = rest, prev_smaller

        repeats_left = (heads + repeats).repeat(repeats) - np.arange(len(members))
        tier = group_ids.repeat(group_ends - group_ids) + repeats_left
        batches.append(
            _GroupBatch(
                members,
                concat_ranges(group_ids, group_ends - group_ids),
                tier,
                rest.repeat(repeats),
            )
        )
        has_smaller = prev_smaller != sentinel
        groups.promote(prev_smaller[has_smaller], repeats[has_smaller])
        unfinished = group_ids > string_starts
        string_starts = string_starts[unfinished]
        group_ends = group_ids[unfinished]
    return batches


class _SuffixGroups:
    """The suffix groups of all strings. Member lists are written once, at creation; stale entries are skipped."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray) -> None:
        num_symbols = len(symbols)
        self.ending_at, self._of, self._size, self._listed_at, self._listed = np.zeros(
            (5, num_symbols + 1), np.int64
        )
        self._lists = np.empty(2 * num_symbols, np.int64)
        self._used = 0
        string_ids = sizes_to_segment_ids(sizes)
        order = np.lexsort((symbols, string_ids.astype(np.min_scalar_type(len(sizes)))))
        self._form(
            order,
            np.arange(num_symbols),
            string_ids * (int(symbols.max(initial=0)) + 1) + symbols[order],
        )

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the current members of each group in turn, ordered by text position."""
        counts = self._listed[group_ids]
        candidates = self._lists[concat_ranges(self._listed_at[group_ids], counts)]
        return candidates[self._of[candidates] == group_ids.repeat(counts)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups in the top slots of their current groups, in ascending order of ``repeats``."""
        keys = self._of[suffixes] << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self._size[old_groups] -= moved_counts
        ends = old_groups + self._size[old_groups]
        self.ending_at[ends[ends > old_groups]] = old_groups[ends > old_groups]
        self._form(suffixes[order], concat_ranges(ends, moved_counts), keys)

    def _form(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        run_starts, sizes = find_runs(keys)
        group_ids = slots[run_starts]
        self._of[suffixes] = group_ids.repeat(sizes)
        self._size[group_ids] = self._listed[group_ids] = sizes
        self.ending_at[group_ids + sizes] = group_ids
        self._listed_at[group_ids] = self._used + run_starts
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)
