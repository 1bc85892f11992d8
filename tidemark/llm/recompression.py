"""Select content-defined anchors for word windows using recompression.

Each round first replaces every run of equal symbols with a single symbol. It then partitions the
alphabet into left and right symbols and replaces every adjacent left-right pair with a single
symbol. A new symbol's id is a hash of the symbols it replaces, and that hash also determines its
side, so ids are consistent across all tasks of a job without a shared dictionary.

Two occurrences of a passage compress identically except at their boundaries, where a round can
merge a symbol with the surrounding context. Excluding those symbols leaves the window's
*interior*, which depends only on the words in the window.
See Jeż, "Faster fully compressed pattern matching by recompression", ACM TALG 2015.
"""

import math
from dataclasses import dataclass

import numpy as np

from tidemark.llm.arrays import changes, covered, hash_pairs, run_bounds

# Each round merges a quarter of all adjacent pairs, so mean symbol length grows by this factor.
GROWTH_FACTOR = 4 / 3
POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Level:
    """A symbol sequence in which symbol ``i`` covers the words ``bounds[i]:bounds[i + 1]``."""

    names: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class CompressionStep:
    """The next level, with old-to-new index mappings for an interior's first and last symbols."""

    level: Level
    new_first: np.ndarray
    new_last: np.ndarray


def compress_runs(level: Level) -> CompressionStep:
    """Merge each run into one symbol. Interiors drop boundary runs, which may extend outside."""
    is_start = changes(level.names)
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    symbols = level.names[bounds[:-1]]
    run_lengths = np.diff(bounds)
    runs = np.flatnonzero(run_lengths > 1)
    symbols[runs] = hash_pairs(symbols[runs], run_lengths[runs].astype(np.uint64))
    parents = np.cumsum(is_start) - 1
    return CompressionStep(
        Level(symbols, level.bounds[bounds]), parents + 1, parents - 1
    )


def compress_pairs(level: Level, round_number: int) -> CompressionStep:
    """Merge each left-right pair. Interiors drop symbols that could pair across their boundary."""
    right = (level.names >> np.uint64(round_number % 64) & np.uint64(1)).astype(bool)
    is_start = np.append(True, right[:-1] | ~right[1:])
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    symbols = level.names[bounds[:-1]]
    pairs = np.flatnonzero(np.diff(bounds) > 1)
    symbols[pairs] = hash_pairs(symbols[pairs], level.names[bounds[pairs] + 1])
    parents = np.cumsum(is_start) - 1
    return CompressionStep(
        Level(symbols, level.bounds[bounds]), parents + right, parents - ~right
    )


def estimate_rounds(window: int) -> int:
    """Estimate the number of rounds after which the interior covers about half of a window."""
    return max(1, round(math.log(1 + window / 18, GROWTH_FACTOR)))


def anchor_windows(
    words: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and position for each window ``words[start:start + window]``.

    The anchor is the longest symbol at the highest level where the interior is non-empty, so equal
    windows have equal anchors at equal offsets. Adjacent windows usually share an anchor.
    """
    anchors = np.empty(len(starts), np.uint64)
    positions = np.empty(len(starts), np.int64)
    level = Level(words, np.arange(len(words) + 1))
    pending = np.arange(len(starts))
    first = starts
    last = starts + window - 1
    margin = 0
    for phase in range(2 * estimate_rounds(window)):
        step = compress_pairs(level, phase // 2) if phase % 2 else compress_runs(level)
        new_first = step.new_first[first]
        new_last = step.new_last[last]
        if (empty := new_first > new_last).any():
            longest = _longest_symbols(words, level, first[empty], last[empty], margin)
            anchors[pending[empty]], positions[pending[empty]] = longest
            pending = pending[~empty]
            new_first = new_first[~empty]
            new_last = new_last[~empty]
        level = step.level
        first = new_first
        last = new_last
        margin = phase // 2 + 1
    anchors[pending], positions[pending] = _longest_symbols(
        words, level, first, last, margin
    )
    return anchors, positions


class AnchoredWindows:
    """Windows sorted by start, with their ``anchors``. Only the words they cover are compressed."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, window: int) -> None:
        mask = covered(starts, starts + window, len(words))
        self.words = words[mask]
        self.starts = mask.cumsum()[starts] - 1
        self.window = window
        self.anchors, self.places = anchor_windows(self.words, self.starts, window)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of consecutive windows sharing an anchor."""
        bounds = run_bounds(
            self.anchors, self.places, self.starts - np.arange(len(self.starts))
        )
        return bounds[:-1], bounds[1:] - 1

    def grown(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash the words covered by windows ``first`` to ``last``, which must share an anchor.

        The anchor hash is extended one word at a time, first to the right and then to the left.
        """
        hashes = self.anchors[first]
        positions = self.places[first]
        right_pass = 1, positions, self.starts[last] + self.window - positions
        left_pass = -1, positions - 1, positions - self.starts[first]
        for step, origins, lengths in (right_pass, left_pass):
            active = np.arange(len(hashes))
            for offset in range(lengths.max()):
                active = active[lengths[active] > offset]
                pair = hashes[active], self.words[origins[active] + step * offset]
                hashes[active] = hash_pairs(*pair[::step])
        return hashes


def _longest_symbols(
    words: np.ndarray, level: Level, first: np.ndarray, last: np.ndarray, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each interior's longest symbol, breaking ties by hash and then rightmost position.

    A window has at least ``margin`` words on each side of its interior. Including that context in
    the hash prevents short, common phrases from being mistaken for duplicates.
    """
    lengths = np.minimum(np.diff(level.bounds), 2**16 - 1).astype(np.uint64)
    priorities = lengths << np.uint64(16) | level.names >> np.uint64(48)
    sort_keys = priorities << np.uint64(32) | np.arange(
        len(priorities), dtype=np.uint64
    )

    interior_runs = run_bounds(first, last)
    interiors = np.column_stack(
        [first[interior_runs[:-1]], last[interior_runs[:-1]] + 1]
    ).ravel()
    best = (
        np.maximum.reduceat(np.append(sort_keys, np.uint64(0)), interiors)[::2]
        & POSITION_MASK
    )

    anchor_runs = run_bounds(best)
    indices = best[anchor_runs[:-1]].astype(np.int64)
    hashes = level.names[indices]
    starts = level.bounds[indices]
    stops = level.bounds[indices + 1]
    for offset in range(margin):
        hashes = hash_pairs(
            hash_pairs(hashes, words[starts - 1 - offset]), words[stops + offset]
        )
    window_counts = np.diff(interior_runs[anchor_runs])
    return np.repeat(hashes, window_counts), np.repeat(starts, window_counts)
