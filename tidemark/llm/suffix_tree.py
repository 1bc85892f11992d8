"""States and transition counts for a word-level probabilistic suffix tree.

A context is a short sequence of tokens preceding a position in a text. Its parent in the tree is
the same context without its oldest token, and the root is the empty context.
See Ron, Singer and Tishby, "The power of amnesia", Machine Learning 1996.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import (
    changes,
    find_sorted,
    hash_pairs,
    run_bounds,
    composite_keys,
)
from tidemark.llm.words import Words, split_words

ROOT = 0
CONTEXT_COLUMNS = ("length", "name", "parent", "oldest", "count")
TRANSITION, SAMPLED_ONE_IN = -1, 1024
# Words are never empty, so the empty string's hash can serve as the end-of-text separator token.
END = np.uint64(xxhash.xxh64_intdigest(b""))


def tokenize(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append ``END``."""
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return Words(tokens, words.bounds + np.arange(len(words.bounds)))


def frequent_contexts(
    tokens: np.ndarray, depth: int, min_support: float
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts preceding at least a ``min_support`` fraction of ``tokens``, with counts.

    Rows with length ``TRANSITION`` are a hash-based sample of (frequent context, next token) pairs.
    Every slice samples the same pairs, so the sample can be used to estimate the model size.
    """

    def build_batch(*values: np.ndarray | int) -> pa.RecordBatch:
        columns = np.broadcast_arrays(*values)
        return pa.record_batch(
            [column.astype(np.int64) for column in columns], CONTEXT_COLUMNS
        )

    def sample_transitions(
        contexts: np.ndarray, next_tokens: np.ndarray
    ) -> pa.RecordBatch:
        pairs = contexts + next_tokens
        return build_batch(
            TRANSITION, np.unique(pairs[pairs < 2**64 // SAMPLED_ONE_IN]), 0, 0, 0
        )

    positions = np.arange(len(tokens))
    hashes = np.zeros(len(tokens), np.uint64)
    yield from (
        build_batch(0, hashes[:1], 0, 0, len(tokens)),
        sample_transitions(hashes, tokens),
    )
    for length in range(1, depth + 1):
        oldest = tokens[positions - length]
        codes, uniques = pd.factorize(hashes + oldest)
        counts = np.bincount(codes)
        frequent = counts >= min_support * len(tokens)
        exemplars = np.empty(len(uniques), np.int64)
        exemplars[codes] = np.arange(len(codes))
        exemplars = exemplars[frequent]
        frequent_indices = np.flatnonzero(frequent[codes])
        uniques[frequent] = hash_pairs(hashes[exemplars], oldest[exemplars])
        yield build_batch(
            length,
            uniques[frequent],
            hashes[exemplars],
            oldest[exemplars],
            counts[frequent],
        )
        positions = positions[frequent_indices]
        hashes = uniques[codes[frequent_indices]]
        yield sample_transitions(hashes, tokens[positions])
        can_extend = oldest[frequent_indices] != END
        positions = positions[can_extend]
        hashes = hashes[can_extend]


@dataclass(frozen=True)
class ContextTree:
    """Contexts stored by index as an ``oldest`` token and a parent. Parents precede children."""

    oldest: np.ndarray
    parents: np.ndarray

    def longest(self, tokens: np.ndarray) -> np.ndarray:
        """Return the longest matching context preceding each token within its text."""
        positions, length = np.arange(len(tokens)), 1
        longest = nodes = self._children.get_indexer(np.roll(tokens, 1)) + 1
        while len(extendable := np.flatnonzero(self._extended[nodes])):
            positions = positions[extendable]
            parents = nodes[extendable]
            length = length + 1
            nodes = (
                self._children.get_indexer(
                    composite_keys(parents, tokens[positions - length])
                )
                + 1
            )
            longest[positions] = np.maximum(nodes, parents)
        return longest

    @cached_property
    def _children(self) -> pd.Index:
        return pd.Index(composite_keys(self.parents, self.oldest)[1:])

    @cached_property
    def _extended(self) -> np.ndarray:
        """Mask of non-root contexts with children. A context that starts a text has none."""
        has_children = np.bincount(self.parents, minlength=len(self.parents)) > 0
        has_children[ROOT] = False
        return has_children

    def suffixes(self, contexts: np.ndarray, depth: int) -> list[np.ndarray]:
        """Return ``depth`` levels: ``contexts``, their parents, etc. The root is its own parent."""
        levels = [contexts]
        while len(levels) < depth:
            levels.append(self.parents[levels[-1]])
        return levels

    def with_ancestors(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the selected contexts, all their suffixes and the root."""
        mask = selected.copy()
        mask[ROOT] = True
        while not mask[self.parents[mask]].all():
            mask[self.parents[mask]] = True
        return mask


@dataclass(frozen=True)
class Counts:
    """Context-to-token transition counts for a set of tokens, sorted by token and context."""

    tokens: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, partials: list[list[np.ndarray]]) -> Self:
        """Sum partial counts, each given as token, context and count columns.

        Each input is already sorted by token, so the stable sort is essentially a merge.
        """
        tokens, contexts, counts = (np.concatenate(column) for column in zip(*partials))
        token_order = np.argsort(tokens, kind="stable")
        keys = np.cumsum(changes(tokens[token_order])) << 32 | contexts[token_order]
        key_order = np.argsort(keys, kind="stable")
        order = token_order[key_order]
        starts = np.flatnonzero(changes(keys[key_order]))
        first_rows = order[starts]
        return cls(
            tokens[first_rows],
            contexts[first_rows],
            np.add.reduceat(counts[order], starts),
        )

    def columns(self) -> list[np.ndarray]:
        """Return the token, context and count columns."""
        return [self.tokens, self.contexts, self.counts]

    def with_suffixes(self, tree: ContextTree) -> Self:
        """Roll up each context's counts to all of its suffixes."""
        levels = [self.columns()]
        while (non_root := levels[-1][1] != ROOT).any():
            tokens, contexts, counts = (column[non_root] for column in levels[-1])
            levels.append([tokens, tree.parents[contexts], counts])
        return self.summed(levels)


class CountIndex:
    """Lookup index over ``Counts``. Missing entries have a count of 0."""

    def __init__(self, counts: Counts) -> None:
        is_new_token = changes(counts.tokens)
        self._vocabulary = counts.tokens[is_new_token]
        self._keys = (np.cumsum(is_new_token) - 1) << 32 | counts.contexts
        self._counts = np.append(counts.counts, 0)
        self._in_root = np.append(counts.counts[is_new_token], 0)

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Map tokens to the codes used by ``count``, with one lookup per run of equal tokens."""
        bounds = run_bounds(tokens)
        return np.repeat(
            find_sorted(self._vocabulary, tokens[bounds[:-1]]), np.diff(bounds)
        )

    def count_in_root(self, codes: np.ndarray) -> np.ndarray:
        """Return the unigram count of each token."""
        return self._in_root[codes]

    def count(self, codes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the number of times each token follows its context."""
        return self._counts[find_sorted(self._keys, codes << 32 | contexts)]


@dataclass(frozen=True)
class States:
    """The frequent contexts of a trained tree.

    ``totals`` and ``followers`` hold the total and distinct counts of tokens following each
    context. ``retained`` is a mask of the contexts that are states of the model.
    """

    tree: ContextTree
    totals: np.ndarray
    followers: np.ndarray
    retained: np.ndarray

    def base_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, with one bucket for all unknown tokens."""
        return (counts + 1) / (self.totals[ROOT] + self.followers[ROOT] + 1)

    def probabilities(self, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each token's Witten-Bell smoothed probability in its context's longest state.

        ``counts`` holds the token's count for each of the ``suffixes``, followed by its root count.
        The more varied a state's next tokens are, the more backoff weight goes to its parent.
        """
        probs = self.base_probabilities(counts[-1])
        depth = len(counts) - 1
        for suffixes, count in reversed(
            list(zip(self.tree.suffixes(contexts, depth), counts))
        ):
            indices = np.flatnonzero((suffixes != ROOT) & self.retained[suffixes])
            totals = self.totals[suffixes[indices]]
            n_distinct = self.followers[suffixes[indices]]
            probs[indices] = (count[indices] + n_distinct * probs[indices]) / (
                totals + n_distinct
            )
        return probs
