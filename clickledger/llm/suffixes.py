"""Sort the suffixes of a single task's text using polynomial hash comparisons.

Precomputed prefix hashes allow any two substrings to be tested for equality in constant time. A
binary search finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. A hash collision could misplace a suffix, so the result is verified against the raw
bytes and the sort is retried with another base if verification fails.
"""

import numpy as np

from clickledger.llm.arrays import counts_to_offsets, sliding_view, concat_ranges

# Hashes are computed modulo 2**64. At 1,024 bytes or more, some strings collide for every odd base.
MAX_DEPTH = 512

# Odd hash bases, tried in order.
BASES = (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4B, 0xA0761D6478BD6435)


class HashedText:
    """Vectorized comparator for the first ``depth`` bytes of suffixes of ``data``."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self.data, self.depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._prefixes[1:])
        # Multiplying by these inverse powers makes a substring's hash independent of its position.
        self._inverses = np.cumprod(np.full(len(data), pow(base, -1, 2**64), np.uint64))
        window_hashes = self._prefixes[depth:] - self._prefixes[:-depth]
        self.whole = window_hashes * self._inverses[: len(window_hashes)]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair. Pairs must differ within ``depth`` bytes."""
        lcp = np.zeros(len(left), np.int64)
        for power in reversed(range((self.depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + 2**power, self.depth - 1)
            is_match = self._hash(left, candidate_lcp) == self._hash(
                right, candidate_lcp
            )
            lcp = np.where(is_match, candidate_lcp, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before its ``right`` counterpart."""
        is_less = np.zeros(len(left), bool)
        unequal_indices = np.flatnonzero(self.whole[left] != self.whole[right])
        left = left[unequal_indices]
        right = right[unequal_indices]
        lcp = self.common_extension(left, right)
        is_less[unequal_indices] = self.data[left + lcp] < self.data[right + lcp]
        return is_less

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._inverses[starts]


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``suffixes`` by their first ``depth`` bytes within each contiguous group.

    Returns the sorted suffixes and a mask of those that start a group or differ from the previous
    suffix.
    """
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[counts_to_offsets(group_sizes)[:-1]] = True
    for base in BASES:
        sorted_suffixes = _merge_sort(
            HashedText(data, depth, base), suffixes.copy(), group_sizes
        )
        prefixes = sliding_view(data, f"S{depth}")[sorted_suffixes]
        is_run_start = is_group_start.copy()
        is_run_start[1:] |= prefixes[1:] != prefixes[:-1]
        change_indices = np.flatnonzero(is_run_start & ~is_group_start)
        if (prefixes[change_indices - 1] < prefixes[change_indices]).all():
            return sorted_suffixes, is_run_start
    raise RuntimeError("suffix hashes collided under every base")


def _merge_sort(
    text: HashedText, suffixes: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sort each group in place by bottom-up merge sort, batching all merges of the same width."""
    starts = counts_to_offsets(group_sizes)[:-1]
    width = 1
    while (needs_merge := group_sizes > width).any():
        starts = starts[needs_merge]
        group_sizes = group_sizes[needs_merge]
        merge_counts = (group_sizes + width - 1) // (2 * width)
        lows = np.repeat(starts, merge_counts) + 2 * width * concat_ranges(
            np.zeros_like(merge_counts), merge_counts
        )
        highs = np.minimum(
            lows + 2 * width, np.repeat(starts + group_sizes, merge_counts)
        )
        out_of_order = text.precedes(suffixes[lows + width], suffixes[lows + width - 1])
        _merge(text, suffixes, lows[out_of_order], width, highs[out_of_order])
        width *= 2
    return suffixes


def _merge(
    text: HashedText,
    suffixes: np.ndarray,
    lows: np.ndarray,
    width: int,
    highs: np.ndarray,
) -> None:
    """Merge each pair of sorted runs ``[low, low + width)`` and ``[low + width, high)``."""
    right_sizes = highs - lows - width
    right = suffixes[concat_ranges(lows + width, right_sizes)]
    left = suffixes[concat_ranges(lows, np.full_like(lows, width))]
    # Binary search for the rank of each right-run suffix within its left run.
    left_starts = np.repeat(lows, right_sizes)
    ranks = np.zeros(len(right), np.int64)
    for step in (*(width >> shift for shift in range(1, width.bit_length())), 1):
        ranks += step * ~text.precedes(right, suffixes[left_starts + ranks + step - 1])
    # A hash collision can make ranks decrease within a run, but each suffix needs a unique slot.
    ranks = np.maximum.accumulate(left_starts + ranks) - left_starts
    right_indices = (
        concat_ranges(counts_to_offsets(highs - lows)[:-1], right_sizes) + ranks
    )
    slots = concat_ranges(lows, highs - lows)
    suffixes[slots[right_indices]] = right
    suffixes[np.delete(slots, right_indices)] = left
