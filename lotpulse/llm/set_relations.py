"""An exact Jaccard self-join within a single task, using set relations to skip redundant work.

Combines two optimizations (Wang et al., "Leveraging set relations in exact set similarity join",
2017). First, each token's posting list is split into blocks by set size and sorted by token
position, so one failed position check prunes the rest of a block. Second, highly similar sets found
by the same probe never probe the index themselves: overlaps are computed for one representative
pivot and derived incrementally for the others.

A set is represented by its full size and its shared tokens in ascending order. Its remaining
elements, which occur in no other set, are treated as sorting first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lotpulse.llm.arrays import RaggedArray, runs


def min_required_overlap(
    size: np.ndarray | int, other_size: np.ndarray | int, percent: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach `percent` Jaccard similarity."""
    return -(-percent * (size + other_size) // (100 + percent))


def find_similar_sets(
    tokens: RaggedArray, sizes: np.ndarray, percent: int, pair_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices, each with the earlier rows that are similar and in `pair_mask[row]`.

    Sets must be sorted by ascending size, and `pair_mask` must be strictly lower triangular.
    """
    distinct_tokens, codes = np.unique(tokens.values, return_inverse=True)
    sets = RaggedArray(codes, tokens.offsets)
    index = SkippingIndex(sets, sizes, percent)
    is_pending = pair_mask.any(axis=1)

    def verify_candidates(
        row: int, other_rows: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return other_rows[
            overlaps >= min_required_overlap(sizes[row], sizes[other_rows], percent)
        ]

    for row in reversed(range(len(sets))):
        if not is_pending[row]:
            continue
        is_pending[row] = False
        in_probe_set = np.zeros(len(distinct_tokens), bool)
        in_probe_set[sets[row]] = True
        candidates = index.candidates(row)
        candidate_sets = sets.take(candidates)
        overlaps = candidate_sets.sums(in_probe_set[candidate_sets.values])
        matches = verify_candidates(row, candidates, overlaps)
        yield row, matches[pair_mask[row, matches]]

        members = candidates[
            is_pending[candidates] & (2 * overlaps >= candidate_sets.lengths)
        ]
        if len(members):
            is_pending[members] = False
            group = PivotGroup(sets, sizes, percent, members)
            for member in members:
                matches = verify_candidates(member, group.rows, group.overlaps(member))
                yield member, matches[pair_mask[member, matches]]


class SkippingIndex:
    """An inverted index of set prefixes, in blocks by token and set size, sorted by position."""

    def __init__(self, sets: RaggedArray, sizes: np.ndarray, percent: int):
        self._sets = sets
        self._sizes = sizes
        self._percent = percent
        rows = sets.rows
        remaining = sets.offsets[rows + 1] - np.arange(len(rows))
        # A probe set is never smaller than the indexed set, so equal sizes need the longest prefix.
        in_prefix = remaining >= min_required_overlap(sizes, sizes, percent)[rows]
        rows = rows[in_prefix]
        tokens = sets.values[in_prefix]
        positions = sizes[rows] - remaining[in_prefix]
        order = np.lexsort((positions, sizes[rows], tokens))
        self._rows = rows[order]
        self._block_starts, lengths = runs(tokens[order], sizes[self._rows])
        self._block_tokens = tokens[order[self._block_starts]]
        self._block_sizes = sizes[self._rows[self._block_starts]]
        self._stride = sizes.max(initial=0) + 1
        self._keys = (
            np.repeat(np.arange(len(lengths)) * self._stride, lengths)
            + positions[order]
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the earlier rows that share a token with `row` and pass the position filter."""
        tokens, size = self._sets[row], self._sizes[row]
        first_blocks = np.searchsorted(self._block_tokens, tokens)
        token_blocks = RaggedArray.ranges(
            first_blocks,
            np.searchsorted(self._block_tokens, tokens, "right") - first_blocks,
        )
        other_sizes = self._block_sizes[token_blocks.values]
        min_overlap = min_required_overlap(size, other_sizes, self._percent)
        can_match = (other_sizes <= size) & (
            len(tokens) - token_blocks.rows >= min_overlap
        )
        blocks = token_blocks.values[can_match]
        max_position = (other_sizes - min_overlap)[can_match]

        starts = self._block_starts[blocks]
        stops = np.searchsorted(
            self._keys, blocks * self._stride + max_position, "right"
        )
        is_candidate = np.zeros(len(self._sets), bool)
        is_candidate[
            self._rows[RaggedArray.ranges(starts, np.maximum(stops - starts, 0)).values]
        ] = True
        return np.flatnonzero(is_candidate[:row])


class PivotGroup:
    """A group of similar sets and their candidates, stored as differences from a pivot set.

    The pivot is the member closest to the members' per-token majority vote, which keeps the
    differences small. `rows` lists every set that a member could be similar to.
    """

    def __init__(
        self, sets: RaggedArray, sizes: np.ndarray, percent: int, members: np.ndarray
    ):
        member_sets = sets.take(members)
        token_counts = np.bincount(member_sets.values, minlength=sets.values.max() + 1)
        agreement = member_sets.sums(
            2 * token_counts[member_sets.values] - len(members)
        )
        in_pivot = np.zeros(len(token_counts), bool)
        in_pivot[member_sets[agreement.argmax()]] = True

        pivot_overlaps = sets.sums(in_pivot[sets.values])
        max_extra_tokens = (sets.lengths - pivot_overlaps)[members].max()
        min_overlap = min_required_overlap(sizes[members].min(), sizes, percent)
        is_candidate = (
            np.minimum(pivot_overlaps + max_extra_tokens, sets.lengths) >= min_overlap
        )
        is_candidate[members] = True
        self.rows = np.flatnonzero(is_candidate)
        self._with_pivot = pivot_overlaps[self.rows]

        candidate_sets = sets.take(self.rows)
        pivot = np.flatnonzero(in_pivot)
        is_shared = in_pivot[candidate_sets.values]
        is_missing = np.ones((len(candidate_sets), len(pivot)), bool)
        is_missing[
            candidate_sets.rows[is_shared],
            np.searchsorted(pivot, candidate_sets.values[is_shared]),
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        diff_rows = np.concatenate([missing_rows, candidate_sets.rows[~is_shared]])
        diff_tokens = np.concatenate(
            [pivot[missing_cols], candidate_sets.values[~is_shared]]
        )
        self._pivot_length = len(pivot)
        self._differences = RaggedArray.grouped(
            diff_rows, diff_tokens, len(candidate_sets)
        )
        self._differing = RaggedArray.grouped(
            diff_tokens, diff_rows, diff_tokens.max(initial=0) + 1
        )

    def overlaps(self, member: int) -> np.ndarray:
        """Return the size of the intersection between `member` and each set in `rows`.

        This is the set's overlap with the pivot, minus the pivot tokens missing from `member`, plus
        the tokens on which both differ from the pivot.
        """
        member_idx = np.searchsorted(self.rows, member)
        shared_diff_rows = self._differing.take(self._differences[member_idx]).values
        n_missing = self._pivot_length - self._with_pivot[member_idx]
        return (
            self._with_pivot
            - n_missing
            + np.bincount(shared_diff_rows, minlength=len(self.rows))
        )
