"""Find passages within a given edit distance of indexed items, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk along a string: each step emits the current
byte, and a random bit that depends on the step and that byte decides whether to advance. After an edit the walks of
two strings tend to resynchronize, which maps edit distance to Hamming distance. Each repetition uses its own random
bits and hashes its own random sample of the steps.

An item-length window starts at every word of a document. As in EmbedJoin+ (Zhang and Zhang, 2017), walks are
truncated, and each item's suffixes are also indexed at word boundaries. One walk can then handle items of many
lengths, and an edit affects only the walks that cross it. Every collision is verified by the exact edit distance of
the whole item.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from stewardlens.llm.batches import lengths_to_offsets, concat_ranges
from stewardlens.llm.edit_distance import bounded_substring_distance
from stewardlens.llm.words import SPACE

# A walk advances on half of its steps on average, so WALK_STEPS steps rarely read more than WALK_BYTES bytes.
WALK_STEPS = 40
WALK_BYTES = 24
SAMPLED_STEPS = 20
MAX_REPETITIONS = 64
CALIBRATION_COPIES = 1000

_FILTER_SHIFT = 42
_WINDOW_BATCH_SIZE = 1 << 14
_STEP_MASK = np.uint64(0xFF00)


class RandomWalk:
    """The random bits and sampled steps for one LSH repetition."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.moves_on = rng.random((WALK_STEPS, 256)) < 0.5
        # The hash of an embedding is the sum of one random value per (sampled step, emitted byte) pair.
        self.addends = (
            rng.integers(1 << 48, size=(WALK_STEPS, 256), dtype=np.uint64) << 16
        )
        self.addends[rng.permutation(WALK_STEPS)[SAMPLED_STEPS:]] = 0
        # Precompute the effect of consuming each byte: summed addends in the high bits, step count in bits 8-15.
        transitions = np.zeros((WALK_STEPS + 1, 256), np.uint64)
        for step in reversed(range(WALK_STEPS)):
            transitions[step] = (
                self.addends[step]
                + 256
                + np.where(self.moves_on[step], 0, transitions[step + 1])
            )
        self._visits = transitions.ravel()

    def hashes(self, columns: np.ndarray) -> np.ndarray:
        """Return the LSH key of each window, given a byte matrix with one column per window."""
        keys = np.zeros(columns.shape[1], np.uint64)
        for current_bytes in columns:
            keys += self._visits.take(
                (keys & _STEP_MASK | current_bytes).view(np.int64), mode="clip"
            )
        return keys >> 16 << 16


def _max_walk_bytes(item_length: int) -> int:
    """Return the maximum bytes a walk may read. Short items use fewer so they can be indexed at several offsets."""
    return (
        WALK_BYTES
        if item_length >= 2 * WALK_BYTES
        else 16 if item_length >= 32 else min(item_length, 8)
    )


class _Corpus:
    """Concatenated texts and their window start offsets: each word, or each character in scripts without spaces."""

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = lengths_to_offsets(self.lengths + 1)
        self._data = np.frombuffer(b" ".join([*texts, b" " * WALK_BYTES]), np.uint8)
        self.openings = np.flatnonzero(
            (self._data != SPACE) & (np.roll(self._data, 1) == SPACE)
            | (self._data >= 0xE0)
        )

    def columns(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        return np.array(
            [self._data[offset:].take(window_starts) for offset in range(width)]
        )

    def locate(self, window_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_ids = np.searchsorted(self.starts, window_starts, "right") - 1
        return text_ids, window_starts - self.starts[text_ids]


class _LshTable(NamedTuple):
    """Sorted LSH keys for one repetition and window width, with each key's source item and offset in that item."""

    walk: RandomWalk
    width: int
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


def apply_random_edits(text: bytes, n_edits: int, rng: np.random.Generator) -> bytes:
    """Apply random insertions, deletions and substitutions to `text`, sampling new bytes from `text` itself."""
    edited = bytearray(text)
    for edit_type, position_frac, source_frac in zip(
        rng.integers(3, size=n_edits), rng.random(n_edits), rng.random(n_edits)
    ):
        position = int(position_frac * len(edited))
        edited[position : position + (edit_type > 0)] = [
            text[int(source_frac * len(text))]
        ] * int(edit_type < 2)
    return bytes(edited)


class ItemIndex:
    """LSH index of non-empty items, allowing up to `edit_rate` edits per byte in a match.

    Repetitions are added until the index reaches `target_recall` on sampled items perturbed with the maximum
    number of allowed edits. The measured value is stored in `recall`. Recall is higher for closer matches, and
    exact matches are always found.
    """

    def __init__(self, items: Sequence[bytes], edit_rate: float, target_recall: float):
        self._items = list(items)
        self._limits = [int(edit_rate * len(item)) for item in items]
        self._tables: list[_LshTable] = []
        self._maybe_known = np.zeros(1 << 64 - _FILTER_SHIFT, bool)
        self.repetitions, self.recall = 0, 0.0

        rng = np.random.default_rng(0)
        corpus = _Corpus(items)
        sampled_ids = rng.integers(len(items), size=CALIBRATION_COPIES).tolist()
        missed = [
            (item_id, apply_random_edits(items[item_id], self._limits[item_id], rng))
            for item_id in sampled_ids
        ]
        while not self.repetitions or self.recall < target_recall:
            if self.repetitions == MAX_REPETITIONS:
                raise ValueError(
                    f"recall stays at {self.recall:.3f}; lower the target or the edit rate"
                )
            self._add_repetition(corpus)
            candidates = self._candidates([edited for _, edited in missed])
            missed = [
                sample
                for text_id, sample in enumerate(missed)
                if (text_id, sample[0]) not in candidates
            ]
            self.recall = 1 - len(missed) / CALIBRATION_COPIES

    def _add_repetition(self, corpus: _Corpus) -> None:
        walk, (item_ids, offsets) = RandomWalk(self.repetitions), corpus.locate(
            corpus.openings
        )
        widths = np.array(
            [_max_walk_bytes(length) for length in corpus.lengths.tolist()]
        )[item_ids]
        for width in np.unique(widths).tolist():
            valid_windows = np.flatnonzero(
                (widths == width) & (offsets + width <= corpus.lengths[item_ids])
            )
            keys = walk.hashes(corpus.columns(corpus.openings[valid_windows], width))
            order = np.argsort(keys)
            sources = (
                values[valid_windows[order]].astype(np.int32)
                for values in (item_ids, offsets)
            )
            self._tables.append(_LshTable(walk, width, keys[order], *sources))
            self._maybe_known[keys >> _FILTER_SHIFT] = True
        self.repetitions += 1

    def _candidates(self, texts: Sequence[bytes]) -> dict[tuple[int, int], set[int]]:
        """Map each colliding (text ID, item ID) pair to the item's candidate start offsets in the text."""
        corpus = _Corpus(texts)
        candidates = defaultdict(set)
        for batch_start in range(0, len(corpus.openings), _WINDOW_BATCH_SIZE):
            window_starts = corpus.openings[
                batch_start : batch_start + _WINDOW_BATCH_SIZE
            ]
            columns = corpus.columns(window_starts, WALK_BYTES)
            for table in self._tables:
                keys = table.walk.hashes(columns[: table.width])
                filter_hits = np.flatnonzero(
                    self._maybe_known.take((keys >> _FILTER_SHIFT).view(np.int64))
                )
                low, high = (
                    np.searchsorted(table.keys, keys[filter_hits], side)
                    for side in ("left", "right")
                )
                entries, (text_ids, offsets) = concat_ranges(
                    low, high - low
                ), corpus.locate(window_starts[filter_hits].repeat(high - low))
                starts = offsets - table.offsets[entries]
                for text_id, item_id, start in zip(
                    text_ids.tolist(), table.items[entries].tolist(), starts.tolist()
                ):
                    candidates[text_id, item_id].add(start)
        return candidates

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (text ID, item ID, edit distance) for each verified match, sorted by text ID and item ID."""
        for (text_id, item_id), starts in sorted(self._candidates(texts).items()):
            pattern, max_edits = self._items[item_id], self._limits[item_id]
            windows = _merge_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            )
            distance = min(
                bounded_substring_distance(pattern, texts[text_id][window], max_edits)
                for window in windows
            )
            if distance <= max_edits:
                yield text_id, item_id, distance


def _merge_windows(starts: list[int], before: int, after: int) -> Iterator[slice]:
    first = last = starts[0]
    for start in starts:
        if start - before > last + after:
            yield slice(max(0, first - before), max(0, last + after))
            first = start
        last = start
    yield slice(max(0, first - before), max(0, last + after))
