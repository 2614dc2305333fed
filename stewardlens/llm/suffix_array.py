"""Find maximal repeats in a bounded set of texts using the LCP interval tree of an enhanced suffix array.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004). Suffixes with a
common prefix are contiguous in sorted order, and these intervals nest to form a tree. An interval's longest common
prefix (LCP) is right-maximal; it is a maximal repeat if it is also left-diverse, meaning that its suffixes are not
all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from stewardlens.llm.batches import lengths_to_offsets, concat_ranges, run_offsets
from stewardlens.llm.words import HASH_MULTIPLIER, sliding_uint64_view


class RepeatFamily(NamedTuple):
    """A subtree of the LCP interval tree: maximal repeats with a common prefix.

    Suffix i, in sorted order, begins at offset `starts[i]` of text `owners[i]`. Each repeat is (length, lo, hi) and
    occurs at every suffix in the range [lo, hi). Nested repeats precede the shorter repeats of enclosing intervals.
    """

    owners: np.ndarray
    starts: np.ndarray
    repeats: list[tuple[int, int, int]]


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` bytes. Requires `len(data) >= width >= 8`."""
    mixed = sliding_uint64_view(data) * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    hashes = mixed[width - 8 :].copy()
    for offset in range(0, width - 8, 8):
        hashes *= HASH_MULTIPLIER
        hashes += mixed[offset : offset + len(hashes)]
    return hashes


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length, start = min(len(left), len(right)), 0
    while (
        start + 128 < length and left[start : start + 128] == right[start : start + 128]
    ):
        start += 128
    end = min(start + 128, length)
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8


def left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up with a stack and yield its maximal repeats as (length, lo, hi).

    `lcp[i]` is the common prefix length of suffixes i and i + 1, and `prev_bytes[i]` is the byte preceding suffix i.
    """
    change_counts = list(
        accumulate((left != right for left, right in pairwise(prev_bytes)), initial=0)
    )
    stack = []
    for rank, length in enumerate([*lcp, 0]):
        lo = rank
        while stack and stack[-1][0] > length:
            interval_lcp, lo = stack.pop()
            if change_counts[rank] > change_counts[lo]:
                yield interval_lcp, lo, rank + 1
        if length >= min_length and (not stack or stack[-1][0] < length):
            stack.append((length, lo))


def find_maximal_repeats(
    texts: Sequence[bytes], min_length: int
) -> Iterator[RepeatFamily]:
    """Yield all maximal repeats of at least `min_length` bytes with their occurrences. No text may be shorter.

    The suffix array is built one bucket at a time, keyed by a hash of the first `min_length` bytes. A bucket whose
    suffixes all follow the same byte contains no maximal repeat and is never sorted, which skips the interior of every
    long repeat. Suffixes are compared by their bytes, so hash collisions cannot affect the result.
    """
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    window_counts = lengths - min_length + 1
    text_starts = lengths_to_offsets(lengths)[:-1]
    positions = concat_ranges(text_starts, window_counts)
    prev_bytes = np.frombuffer(data, np.uint8)[positions - 1].astype(np.int32)
    prev_bytes[lengths_to_offsets(window_counts)[:-1]] = -1 - np.arange(len(texts))

    hashes = window_hashes(data, min_length)[positions]
    order = np.argsort(hashes)
    hashes = hashes[order]
    positions = positions[order]
    prev_bytes = prev_bytes[order]
    left_diverse = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (prev_bytes[1:] != prev_bytes[:-1])
    )
    if not len(left_diverse):
        return
    bucket_offsets = run_offsets(hashes)
    for bucket in np.unique(np.searchsorted(bucket_offsets, left_diverse, "right")):
        bucket_slice = slice(bucket_offsets[bucket - 1], bucket_offsets[bucket])
        text_indices = (
            np.searchsorted(text_starts, positions[bucket_slice], "right") - 1
        )
        starts = positions[bucket_slice] - text_starts[text_indices]
        suffixes = [
            texts[text_idx][start:]
            for text_idx, start in zip(text_indices.tolist(), starts.tolist())
        ]
        suffix_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        lcp = [
            common_prefix_length(suffixes[i], suffixes[j])
            for i, j in pairwise(suffix_order)
        ]
        repeats = list(
            left_diverse_intervals(
                lcp, prev_bytes[bucket_slice][suffix_order].tolist(), min_length
            )
        )
        yield RepeatFamily(text_indices[suffix_order], starts[suffix_order], repeats)
