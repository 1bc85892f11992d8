"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding is a random walk over a sequence: each step emits the current word, and a random
bit derived from the step and that word decides whether to advance. The walks over two sequences
diverge after an edit, but stay aligned once they realign. A small edit distance therefore gives a
small Hamming distance, and a few sampled coordinates of the embedding form an LSH key.
See Chakraborty, Goldenberg and Koucký, STOC 2016, and Zhang and Zhang, "EmbedJoin", KDD 2017.
"""

import math
from dataclasses import dataclass

import numpy as np

PADDING = np.uint64(0)
SAMPLED_COORDINATES = 3
WALKS_PER_ROUND = 8
# Calibration runs enough trials to expect this many false negatives at the target recall.
EXPECTED_MISSES = 4


@dataclass(frozen=True)
class Walks:
    """Parameters of independent CGK embeddings, with one row per step and one column per walk.

    Each step multiplies 32 bits of the word's hash by an entry of ``coins`` and advances if the top
    bit of the product is set. ``weights`` are nonzero only at the sampled steps.
    """

    coins: np.ndarray
    weights: np.ndarray

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one LSH key per sequence and walk. Walks stop advancing at ``PADDING``."""
        count, length = sequences.shape
        padded = np.full((count, length + 1), PADDING, np.uint32)
        padded[:, :length] = sequences
        positions = np.tile(np.arange(count) * (length + 1), (self.coins.shape[1], 1))
        keys = np.zeros(positions.shape, np.uint64)
        for multipliers, weights in zip(self.coins.astype(np.uint32), self.weights):
            words = padded.take(positions)
            (sampled_walks,) = weights.nonzero()
            keys[sampled_walks] += words[sampled_walks] * weights[sampled_walks, None]
            words *= multipliers[:, None]
            positions += words >> 31
        return keys.T


def calibrate_walks(length: int, num_edits: int, recall: float) -> Walks:
    """Sample enough walks to reach the target ``recall`` for sequences ``num_edits`` edits apart.

    The embedding's theoretical bound is too loose to derive the number of walks, so it is measured
    on random sequences of ``length`` words, each with the full number of random edits.
    """
    rng = np.random.default_rng([length, num_edits])
    num_trials = math.ceil(EXPECTED_MISSES / (1 - recall))
    originals = _random_odd(rng, num_trials, length)
    edited = _apply_random_edits(rng, originals, num_edits)
    rounds = []
    while not rounds or len(originals) > EXPECTED_MISSES // 2:
        rounds.append(_sample_walks(rng, length))
        missed = (rounds[-1].keys(originals) != rounds[-1].keys(edited)).all(axis=1)
        originals = originals[missed]
        edited = edited[missed]
    return Walks(
        np.hstack([r.coins for r in rounds]), np.hstack([r.weights for r in rounds])
    )


def closest_substrings(
    patterns: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of each pattern's best substring match in its text.

    Patterns are limited to 64 words. Each column of the distance matrix is stored as two bit
    vectors: ``vp`` and ``vn`` mark positive and negative vertical deltas. ``hp`` and ``hn`` mark
    horizontal deltas, and ``d0`` zero diagonal deltas. See Myers, "A fast bit-vector algorithm for
    approximate string matching", JACM 1999.
    """
    count, length = patterns.shape
    vp = np.full(count, 2**64 - 1, np.uint64)
    vn = np.zeros(count, np.uint64)
    distances = np.full((texts.shape[1] + 1, count), length)
    is_match = np.zeros((count, 64), bool)
    for stop, words in enumerate(texts.T, 1):
        np.equal(patterns, words[:, None], out=is_match[:, :length])
        xv = np.packbits(is_match, bitorder="little").view(np.uint64) | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        delta = (hp >> length - 1 & 1) - (hn >> length - 1 & 1)
        distances[stop] = distances[stop - 1] + delta.view(np.int64)
        vp, vn = hn << 1 | ~(d0 | hp << 1), hp << 1 & d0
    return distances.min(axis=0), distances.argmin(axis=0)


def _sample_walks(rng: np.random.Generator, length: int) -> Walks:
    """Sample walks with the expected two steps per word; later steps would mostly read padding."""
    num_steps = 2 * length
    is_sampled = (
        rng.random((num_steps, WALKS_PER_ROUND)).argsort(axis=0) < SAMPLED_COORDINATES
    )
    multipliers, weights = _random_odd(rng, 2, num_steps, WALKS_PER_ROUND)
    return Walks(multipliers, weights * is_sampled)


def _apply_random_edits(
    rng: np.random.Generator, originals: np.ndarray, num_edits: int
) -> np.ndarray:
    """Randomly delete, replace or insert words, then truncate or pad to the original length."""
    count, length = originals.shape
    edit_mask = rng.random(originals.shape).argsort(axis=1) < num_edits
    deleted, replaced, inserted = edit_mask & (
        rng.integers(3, size=originals.shape) == np.arange(3)[:, None, None]
    )
    words = np.stack([_random_odd(rng, count, length), originals], axis=2).reshape(
        count, -1
    )
    drop_mask = np.stack([~(replaced | inserted), deleted | replaced], axis=2).reshape(
        count, -1
    )
    words[drop_mask] = _random_odd(rng, np.count_nonzero(drop_mask))
    return np.take_along_axis(
        words, drop_mask.argsort(axis=1, kind="stable")[:, :length], axis=1
    )


def _random_odd(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)
