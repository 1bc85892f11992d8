"""Match criteria for benchmark contamination, and the per-task search for matching passages."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from tidemark.llm.arrays import (
    changes,
    hash_pairs,
    offsets,
    chunk_slices,
    concat_ranges,
)
from tidemark.llm.random_walks import (
    PADDING,
    Walks,
    calibrate_walks,
    closest_substrings,
)
from tidemark.llm.words import Words

# Random walks over longer sequences rarely realign, so longer items are embedded in equal chunks.
# Any match of the item has at least one chunk with no more than its proportional share of edits.
MAX_PASSAGE_WORDS = 64
WINDOW_BATCH_SIZE = 1024
PASSAGE_BATCH_SIZE = 8192
COLLISION_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item of any length or script.

    Texts are tokenized into words: case-insensitive alphanumeric runs, or single characters in
    scripts without spaces. A match covers the whole item, or at least ``part_words`` consecutive
    words of it, with up to ``edit_share`` of them inserted, deleted or substituted. Exact matches
    are always found. For passages with that many random edits, recall is at least ``recall``.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    part_words: int = 32

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 1 / 3 and 0 < self.recall < 1):
            raise ValueError(
                "edit_share must be under a third, and recall between 0 and 1"
            )
        if not 1 <= self.part_words <= MAX_PASSAGE_WORDS // 2:
            raise ValueError(f"part_words must be from 1 to {MAX_PASSAGE_WORDS // 2}")

    def passages(self, num_words: int) -> dict[int, np.ndarray]:
        """Return the start offsets of an item's search passages, keyed by passage length."""
        num_chunks = max(math.ceil(num_words / MAX_PASSAGE_WORDS), 1)
        bounds = np.arange(num_chunks + 1) * num_words // num_chunks
        starts = {
            int(n): bounds[:-1][np.diff(bounds) == n]
            for n in set(np.diff(bounds)) - {0}
        }
        if num_words > self.part_words:
            starts[self.part_words] = np.arange(num_words - self.part_words + 1)
        return starts

    def edits(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of ``length`` words."""
        return int(length * self.edit_share)

    def intact_grams(self, length: int) -> int:
        """Return the minimum number of n-grams a match preserves. Each edit breaks at most two."""
        return max(length - 1, 1) - 2 * self.edits(length)

    def possible_starts(self, hits: np.ndarray, length: int) -> np.ndarray:
        """Return candidate match start positions, given the sorted positions of n-gram hits."""
        max_ngram_offset = max(length - 2, 0) + self.edits(length)
        earliest = np.maximum(
            hits[self.intact_grams(length) - 1 :] - max_ngram_offset, 0
        )
        latest = hits[: len(earliest)]
        has_enough_hits = earliest <= latest
        earliest = earliest[has_enough_hits]
        latest = latest[has_enough_hits]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return concat_ranges(earliest, latest - earliest + 1)


class Match(NamedTuple):
    """A matched passage starting at word ``first`` of ``item``, ending at ``stop`` in ``text``."""

    text: int
    item: int
    first: int
    distance: int
    stop: int


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return bigram hashes, or unigram hashes for single-word passages."""
    return hash_pairs(hashes[..., :-1], hashes[..., 1:]) if length > 1 else hashes


@dataclass(frozen=True)
class NgramBloomFilter:
    """A Bloom filter over the benchmark's (n-gram, passage length) pairs.

    One cell lookup covers all ``lengths`` for an n-gram. Saturation only adds false positives.
    """

    cells: np.ndarray
    lengths: Sequence[int]
    matching: MatchConfig

    @staticmethod
    def marks(
        ngrams: np.ndarray, length: int, num_cells: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's cell index and its bit mask for the given passage length."""
        return _cell_index(ngrams, num_cells), np.uint64(1) << (ngrams + length) % 64

    def excerpts(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, stops) for candidate spans that cover every possible match."""
        for lengths in filter(None, ({*self.lengths} & {1}, {*self.lengths} - {1})):
            ngrams = grams(words.hashes, max(lengths))
            cells = self.cells.take(_cell_index(ngrams, len(self.cells)))
            positions = np.flatnonzero(cells > 0)
            cells = cells[positions]
            rotations = ngrams[positions] % 64
            length_masks = cells >> rotations | cells << (64 - rotations) % 64
            for length in sorted(lengths):
                hits = positions[length_masks & np.uint64(1 << length % 64) > 0]
                starts = self.matching.possible_starts(hits, length)
                text_ids = words.text_at(starts)
                max_edits = self.matching.edits(length)
                is_span_start = changes(text_ids) | (
                    np.diff(starts, prepend=0) > length
                )
                stops = np.minimum(
                    starts + length + max_edits, words.bounds[text_ids + 1]
                )
                starts = starts[is_span_start]
                stops = stops[np.roll(is_span_start, -1)]
                if (is_long_enough := stops - starts >= length - max_edits).any():
                    yield length, starts[is_long_enough], stops[is_long_enough]


def search_passages(
    items: Words, length: int, texts: Words, matching: MatchConfig
) -> Iterator[Match]:
    """Yield verified matches in ``texts`` for the items' passages of the given length.

    Only passages and windows that share enough n-grams with the other side are embedded.
    """
    item_offsets = [
        matching.passages(count).get(length, np.arange(0)) for count in items.counts()
    ]
    item_ids = np.repeat(np.arange(len(item_offsets)), list(map(len, item_offsets)))
    starts = items.bounds[item_ids] + np.concatenate(item_offsets)
    hit_cumsum = offsets(
        pd.Index(grams(items.hashes, length)).isin(grams(texts.hashes, length))
    )
    hit_counts = hit_cumsum[starts + max(length - 1, 1)] - hit_cumsum[starts]
    starts = starts[hit_counts >= matching.intact_grams(length)]
    if not len(starts):
        return

    walks = calibrate_walks(length, matching.edits(length), matching.recall)
    for batch in np.array_split(starts, math.ceil(len(starts) / PASSAGE_BATCH_SIZE)):
        table = PassageTable(
            items.hashes[batch[:, None] + np.arange(length)], walks, matching
        )
        item_ids = items.text_at(batch)
        for text_id, passage_id, distance, stop in table.search(texts):
            item_id = item_ids[passage_id]
            yield Match(
                text_id,
                item_id,
                batch[passage_id] - items.bounds[item_id],
                distance,
                stop,
            )


class PassageTable:
    """A locality-sensitive hashing (LSH) index over embeddings of equal-length ``passages``."""

    def __init__(
        self, passages: np.ndarray, walks: Walks, matching: MatchConfig
    ) -> None:
        self.passages = passages
        self.walks = walks
        self.matching = matching
        self.length = passages.shape[1]
        self.edits = matching.edits(self.length)
        # Each edit removes at most one distinct word, ruling out text that just repeats a bigram.
        self._least_variety = _count_distinct_words(passages).min() - self.edits
        keys = walks.keys(passages)
        codes, unique_keys = pd.factorize(keys.ravel())
        self._keys = pd.Index(unique_keys)
        self._bounds = offsets(np.bincount(codes))
        self._owners = np.argsort(codes) // keys.shape[1]

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, passage, distance, stop) for each match. May yield duplicates."""
        passage_ngrams = grams(self.passages, self.length).ravel()
        hits = np.flatnonzero(
            pd.Index(grams(words.hashes, self.length)).isin(passage_ngrams)
        )
        starts = self.matching.possible_starts(hits, self.length)
        for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            yield from self._search_windows(
                words, starts[offset : offset + WINDOW_BATCH_SIZE]
            )

    def _search_windows(self, words: Words, starts: np.ndarray) -> Iterator[tuple]:
        """Embed the windows at ``starts``, look up their LSH keys and verify the candidates."""
        texts = words.text_at(starts)
        windows = _extract_windows(words, texts, starts, self.length)
        is_candidate = _count_distinct_words(windows) >= self._least_variety
        if not is_candidate.any():
            return
        passages, window_ids = self._collisions(self.walks.keys(windows[is_candidate]))
        starts = starts[is_candidate][window_ids]
        texts = texts[is_candidate][window_ids]

        # Verify adjacent windows that collide with the same passage as a single span.
        blocks = starts // self.length
        group_starts = np.flatnonzero(changes(passages, texts, blocks))
        for offset in range(0, len(group_starts), WINDOW_BATCH_SIZE):
            batch = group_starts[offset : offset + WINDOW_BATCH_SIZE]
            base = words.bounds[texts[batch]]
            lo = np.maximum((blocks[batch] - 1) * self.length, base)
            spans = _extract_windows(words, texts[batch], lo, 4 * self.length)
            distances, stops = closest_substrings(self.passages[passages[batch]], spans)
            results = np.column_stack(
                [texts[batch], passages[batch], distances, stops + lo - base]
            )
            yield from map(tuple, results[distances <= self.edits].tolist())

    def _collisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (passage, window) index pairs that share an LSH key."""
        codes = self._keys.get_indexer(keys.ravel())
        window_ids = np.flatnonzero(codes >= 0) // keys.shape[1]
        codes = codes[codes >= 0]
        counts = self._bounds[codes + 1] - self._bounds[codes]
        collision_mask = np.zeros((len(self.passages), len(keys)), bool)
        for batch in chunk_slices(counts, COLLISION_BATCH_SIZE):
            passage_ids = self._owners[
                concat_ranges(self._bounds[codes[batch]], counts[batch])
            ]
            collision_mask[passage_ids, np.repeat(window_ids[batch], counts[batch])] = (
                True
            )
        return np.divmod(np.flatnonzero(collision_mask), len(keys))


def _cell_index(ngrams: np.ndarray, num_cells: int) -> np.ndarray:
    return ((ngrams >> 32) * num_cells >> 32).view(np.int64)


def _extract_windows(
    words: Words, texts: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of ``size`` word hashes per start, padded past the end of its text."""
    positions = starts[:, None] + np.arange(size)
    in_bounds = positions < words.bounds[texts + 1, None]
    return np.where(in_bounds, words.hashes.take(positions, mode="clip"), PADDING)


def _count_distinct_words(sequences: np.ndarray) -> np.ndarray:
    """Count the distinct words in each row."""
    return np.count_nonzero(np.diff(np.sort(sequences, axis=1), axis=1), axis=1) + 1
