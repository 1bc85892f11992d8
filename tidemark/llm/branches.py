"""Sharded processing of a suffix tree's rare contexts, which are too numerous to broadcast.

A branch is the subtree rooted at a rare context whose parent (the anchor) is a common context. Each
branch belongs to one shard, which counts and prunes it using only the anchor's next-token counts.

Each n-gram is one column of a matrix: an anchor, the next token, and the tokens preceding the
anchor, nearest first. ``NO_WORD`` pads positions beyond the tree depth or the document start.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from tidemark.llm.arrays import ranked, run_bounds, composite_keys
from tidemark.llm.words import Words

ANCHOR, TOKEN, OLDER = range(3)
NO_WORD = 0
# High hash bits that index the word lookup table. On a collision, the most frequent word is kept.
SLOT_BITS = 22


@dataclass(frozen=True)
class GramSharding:
    """Encodes n-grams and partitions them across ``shards``.

    ``lengths`` holds the length of each common context. To reduce payload size, tokens in ``words``
    are dictionary-encoded as ids starting at 1, and all other tokens keep their hashes.
    """

    depth: int
    lengths: np.ndarray
    words: np.ndarray
    shards: int

    def grams(
        self, words: Words, anchors: np.ndarray, anchor_mask: np.ndarray, shards: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (shard, n-grams, document indices) for ``shards``, filtered by ``anchor_mask``.

        A token with no rare context belongs to no branch. Its n-gram alone determines whether it
        falls in this shard range, but its position picks the shard, so hot n-grams cause no skew.
        """
        tokens = words.hashes
        lengths = self.lengths.astype(np.int32).take(anchors)
        rows = np.repeat(
            np.arange(len(words.bounds) - 1, dtype=np.int32), words.counts()
        )
        # Limit the lookback so that contexts never cross a document boundary.
        lookback = self.depth - lengths
        for pos in range(self.depth - 1):
            lookback[words.bounds[:-1][words.counts() > pos] + pos] -= (
                self.depth - 1 - pos
            )
        nearest = np.arange(len(tokens)) - (lengths + 1) * (lookback > 0)

        keys = composite_keys(anchors, tokens.take(nearest))
        min_key, stop = (
            shard * 2**64 // self.shards for shard in (shards.start, shards.stop)
        )
        indices = np.flatnonzero(
            (keys >= min_key) & (keys <= stop - 1) & anchor_mask.take(anchors)
        )
        routing = np.where(
            lookback.take(indices) > 0, keys.take(indices), indices.view(np.uint64)
        )
        buckets = (routing.astype(np.uint32) % len(shards)).astype(
            np.min_scalar_type(len(shards))
        )
        order = np.argsort(buckets, kind="stable")
        buckets, indices = buckets.take(order), indices.take(order)

        encoded = self._spelled(tokens)
        ngrams = np.empty((OLDER + self.depth, len(indices)), np.uint64)
        nearest, lookback, rows = (
            column.take(indices) for column in (nearest, lookback, rows)
        )
        ngrams[ANCHOR], ngrams[TOKEN] = anchors.take(indices), encoded.take(indices)
        for lag, preceding in enumerate(ngrams[OLDER:]):
            np.multiply(
                encoded.take(nearest - lag, mode="wrap"), lag < lookback, out=preceding
            )
        for start, stop in pairwise(run_bounds(buckets)):
            yield shards[buckets[start]], ngrams[:, start:stop], rows[start:stop]

    def pair_keys(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct token hashes and a (token, anchor) key for each n-gram.

        The key is ``token_rank * num_common_contexts + anchor``, with ranks indexing those hashes.
        """
        codes, hashes = pd.factorize(ngrams[TOKEN])
        is_encoded = hashes <= len(self.words)
        hashes[is_encoded] = self.words[hashes[is_encoded] - 1]
        vocabulary, ranks = np.unique(hashes, return_inverse=True)
        return vocabulary, (ranks * len(self.lengths))[codes] + ngrams[ANCHOR].view(
            np.int64
        )

    def _spelled(self, tokens: np.ndarray) -> np.ndarray:
        hash_by_id, id_by_slot = self._listed
        word_ids = id_by_slot.take((tokens >> 64 - SLOT_BITS).view(np.int64))
        return np.where(hash_by_id.take(word_ids) == tokens, word_ids, tokens)

    @cached_property
    def _listed(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from word id to hash, and from hash slot to word id."""
        id_by_slot = np.zeros(2**SLOT_BITS, np.uint32)
        id_by_slot[self.words[::-1] >> 64 - SLOT_BITS] = np.arange(
            len(self.words), 0, -1
        )
        return np.append(np.uint64(NO_WORD), self.words), id_by_slot


@dataclass
class ContextLevel:
    """Statistics for the contexts at one depth below their anchors, and their next tokens.

    ``places`` indexes the n-grams that reach this level, and ``pairs`` maps each to a (context,
    token) pair. Per pair, ``contexts`` holds its context id, ``counts`` its training count and
    ``shorter`` its parent pair in the previous level. Per context, ``totals`` holds its count,
    ``followers`` its number of distinct next tokens and ``retained`` whether it survives pruning.
    """

    places: np.ndarray
    pairs: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray
    shorter: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    retained: np.ndarray


class Branches:
    """The rare contexts of one shard, counted over the n-grams in ``train_mask`` and pruned.

    ``pairs`` maps each n-gram to its (token, anchor) pair, and ``probs`` holds each pair's
    empirical probability of the token given the anchor.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        pairs: np.ndarray,
        train_mask: np.ndarray,
        probs: np.ndarray,
        min_count: float,
        penalty: float,
    ) -> None:
        self._pairs, self._levels = pairs, []
        indices = np.arange(len(train_mask))
        node_ids = ngrams[ANCHOR]
        for preceding in ngrams[OLDER:]:
            extendable = np.flatnonzero(preceding[indices] != NO_WORD)
            indices = indices[extendable]
            node_ids, _ = pd.factorize(
                composite_keys(node_ids[extendable], preceding[indices])
            )
            totals = np.bincount(node_ids, train_mask[indices])
            frequent = np.flatnonzero((totals >= min_count)[node_ids])
            indices = indices[frequent]
            node_ids = node_ids[frequent]

            keys, pairs = ranked(node_ids * len(probs) + pairs[extendable[frequent]])
            contexts, parents = np.divmod(keys, max(len(probs), 1))
            counts = np.bincount(pairs, train_mask[indices])
            parent_probs = probs[parents]
            probs = counts / totals[contexts]
            ratios = np.divide(
                probs, parent_probs, out=np.ones(len(keys)), where=counts > 0
            )
            gains = np.bincount(contexts, counts * np.log(ratios), len(totals))
            num_successors = np.bincount(contexts, counts > 0, len(totals))
            stats = totals, num_successors, gains > penalty * num_successors
            self._levels.append(
                ContextLevel(indices, pairs, contexts, counts, parents, *stats)
            )

        # Retain every ancestor of a retained context, so the state set is suffix-closed.
        for level, parent in pairwise(reversed(self._levels)):
            parent.retained[
                parent.contexts[level.shorter[level.retained[level.contexts]]]
            ] = True

    def count_states(self) -> int:
        """Return the number of retained contexts."""
        return sum(int(level.retained.sum()) for level in self._levels)

    def in_states(self) -> np.ndarray:
        """Return the indices of the n-grams whose token follows a retained rare context."""
        first_level = self._levels[0]
        return first_level.places[
            first_level.retained[first_level.contexts][first_level.pairs]
        ]

    def probabilities(self, anchor_probs: np.ndarray) -> np.ndarray:
        """Return each n-gram's token probability under its longest retained context.

        ``anchor_probs`` holds each (token, anchor) pair's probability under its common state.
        """
        ngram_probs = anchor_probs[self._pairs]
        probs = anchor_probs
        for level in self._levels:
            backoff = probs[level.shorter]
            weights = level.followers[level.contexts]
            probs = (level.counts + weights * backoff) / (
                level.totals[level.contexts] + weights
            )
            probs = np.where(level.retained[level.contexts], probs, backoff)
            ngram_probs[level.places] = probs[level.pairs]
        return ngram_probs
