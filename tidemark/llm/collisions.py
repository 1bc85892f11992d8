"""Collision-counting LSH for maximum inner product search over the vectors of a single task.

Each random projection stores the vectors in a sorted array. A query defines a window around its
projected value in every array, and vectors that fall in enough windows are verified. Widening the
windows replaces rehashing for a larger radius ("virtual rehashing"). See Gan et al., SIGMOD
2012, and Huang et al., "Query-aware locality-sensitive hashing", VLDB 2015.

Inner product search is reduced to nearest neighbour search within each shell, a group of vectors
with similar norms. These are scaled into the unit ball and mapped onto the unit sphere by adding
one dimension. See Huang et al., "H2-ALSH", KDD 2018.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tidemark.llm.arrays import offsets, concat_ranges

# Window half-width, in standard deviations of a projected distance of one radius. Collision
# counts separate near and far vectors best around this value.
WINDOW = 1.5
FIRST_RADIUS, RADIUS_GROWTH = 0.5, 1.25
# Added to each radius so that rounding error cannot exclude a vector tied with the k-th neighbour.
RADIUS_SLACK = 1e-6
CALIBRATION_TRIALS = 4000
SHELL_VECTORS = 1024
# Minimum ratio of the smallest norm to the largest norm within a shell.
SHELL_THICKNESS = 0.7
# Windows are rounded out to whole bins to avoid searching for their bounds. Projections have a
# standard deviation of 1, and out-of-range values are clipped to the outermost bins.
CELLS, CELL_WIDTH = 256, 1 / 40
# Batch sizes that keep each step's arrays in the CPU cache.
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 48, 512
# Number of queries per shell search, which bounds the number of pairs verified at once.
QUERIES_PER_SEARCH = 2048
# Bound on the error from reordering an inner product's terms, relative to the product of the norms.
ROUNDING = 1e-9


@dataclass(frozen=True)
class LshParameters:
    """Random ``projections`` (one per column) and the collision ``threshold`` for candidates."""

    projections: np.ndarray
    threshold: int

    @classmethod
    def drawn(
        cls, dimensions: int, n_projections: int, recall: float, seed: int
    ) -> Self:
        """Sample projections and calibrate the threshold to achieve ``recall`` within the radius.

        The projections are orthogonal, so collision counts have lower variance than they would with
        independent ones. Their distribution is rotation invariant, so the threshold is a quantile
        over random directions, independent of the data. A ``recall`` of 1 verifies every vector.
        """
        rng = np.random.default_rng([seed, dimensions])
        size = max(n_projections, dimensions + 1)
        rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
        trials = rng.normal(size=(CALIBRATION_TRIALS, size))
        trials /= np.sqrt((trials**2).mean(axis=1, keepdims=True))
        collisions = (np.abs(trials[:, :n_projections]) <= WINDOW).sum(axis=1)
        threshold = (
            np.quantile(collisions, 1 - recall, method="lower") if recall < 1 else 0
        )
        return cls(
            rotation[: dimensions + 1, :n_projections] * np.sqrt(size), int(threshold)
        )


class Shell:
    """LSH index over vectors whose norms are at most ``max_norm``.

    Each sorted projection array is stored as prefix bitsets, one per bin. The members of any window
    are then the difference of two bitsets, and collisions are counted for 64 vectors at a time.
    """

    def __init__(
        self, vectors: np.ndarray, max_norm: float, lsh_params: LshParameters
    ) -> None:
        self.size = len(vectors)
        self.threshold = lsh_params.threshold
        scaled = vectors / max_norm
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        bins = _cells(np.column_stack([scaled, extra_dim]) @ lsh_params.projections)

        vector_idx = np.arange(self.size)[:, None]
        proj_idx = np.arange(bins.shape[1])
        bitsets = np.zeros((CELLS + 1, len(proj_idx), -(-self.size // 64)), np.uint64)
        flat_idx = ((bins + 1) * len(proj_idx) + proj_idx) * bitsets.shape[
            -1
        ] + vector_idx // 64
        # Vectors sharing a bit position are in different words, so no step writes an index twice.
        for bit in range(64):
            bitsets.reshape(-1)[flat_idx[bit::64]] |= np.uint64(1 << bit)
        for previous, current in pairwise(bitsets):
            current |= previous
        self.prefixes = bitsets.reshape(-1, bitsets.shape[-1])

    def candidates(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitset per projected query of the vectors that meet the collision threshold."""
        candidate_bits = np.empty((len(radii), self.prefixes.shape[-1]), np.uint64)
        proj_idx = np.arange(centres.shape[1])
        for start in range(0, len(radii), QUERIES_AT_ONCE):
            chunk = slice(start, start + QUERIES_AT_ONCE)
            half_width = WINDOW * radii[chunk, None]
            bounds = (
                _cells(centres[chunk] - half_width),
                _cells(centres[chunk] + half_width) + 1,
            )
            prefix_rows = ((bound * len(proj_idx) + proj_idx).T for bound in bounds)
            lower_prefixes, windows = (
                self.prefixes.take(rows, axis=0) for rows in prefix_rows
            )
            windows ^= lower_prefixes
            candidate_bits[chunk] = members_in_at_least(windows, self.threshold)
        return candidate_bits


def _cells(projected: np.ndarray) -> np.ndarray:
    return np.clip(projected / CELL_WIDTH + CELLS // 2, 0, CELLS - 1).astype(np.int64)


def members_in_at_least(bitsets: np.ndarray, threshold: int) -> np.ndarray:
    """Return a bitset of the members present in at least ``threshold`` of the input bitsets.

    The number of bitsets must be a power of two. Counts are bit-sliced (one bitset per binary
    digit) and summed by pairwise reduction. This runs in place and overwrites ``bitsets``.
    """
    bit_planes = [bitsets]
    while half := len(bit_planes[0]) // 2:
        carry = None
        for plane in bit_planes:
            total, addend = plane[:half], plane[half:]
            carry_out = total & addend
            total ^= addend
            if carry is not None:
                carry_out |= np.bitwise_and(total, carry, out=addend)
                total ^= carry
            carry = carry_out
        bit_planes = [*(plane[:half] for plane in bit_planes), carry]
    result = ~np.zeros_like(bitsets[0])
    for bit, (plane,) in enumerate(bit_planes):
        result = result & plane if threshold >> bit & 1 else result | plane
    return result


class TopKSearch:
    """Track the running top-k ``scores`` and ``ids`` for each query, in descending score order.

    ``bars`` holds the minimum score a vector needs for each query: that of the query's k-th
    neighbour, whether found by this search or another one.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        lsh_params: LshParameters,
        min_scores: np.ndarray | float = -np.inf,
    ) -> None:
        self.bars = np.full(len(ids), min_scores)
        self.own_ids = ids
        self.queries = queries
        self.hashing = lsh_params
        self.lengths = np.linalg.norm(queries, axis=1)
        self.centres = (queries / self.lengths[:, None]) @ lsh_params.projections[:-1]
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.verified = 0

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Index and search the given vectors in descending order of norm."""
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        while len(order):
            max_norm = norms[order[0]]
            size = np.count_nonzero(
                norms[order[:SHELL_VECTORS]] >= SHELL_THICKNESS * max_norm
            )
            self._visit_shell(ids[order[:size]], vectors[order[:size]], max_norm)
            order = order[size:]

    def _visit_shell(
        self, ids: np.ndarray, vectors: np.ndarray, max_norm: float
    ) -> None:
        active = np.flatnonzero(self._cosines(max_norm) <= 1 + RADIUS_SLACK)
        if not len(active):
            return
        shell = Shell(vectors, max_norm, self.hashing)
        for start in range(0, len(active), QUERIES_PER_SEARCH):
            self._widen(
                active[start : start + QUERIES_PER_SEARCH],
                shell,
                ids,
                vectors,
                max_norm,
            )

    def _widen(
        self,
        active: np.ndarray,
        shell: Shell,
        ids: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
    ) -> None:
        """Grow each active query's radius until it covers the distance to its k-th neighbour."""
        has_k_neighbours = np.isfinite(self.bars[active])
        radii = np.where(has_k_neighbours, self._radii(max_norm)[active], FIRST_RADIUS)
        seen_bits = np.uint64(0)
        while len(active):
            candidate_bits = shell.candidates(self.centres[active], radii)
            new_bits = (candidate_bits & ~seen_bits).view(np.uint8)
            is_new = np.unpackbits(new_bits, 1, shell.size, bitorder="little").view(
                bool
            )
            rows, vector_idx = np.divmod(np.flatnonzero(is_new), shell.size)
            query_idx, vector_idx = self._verify(
                active[rows], vector_idx, vectors, max_norm
            )
            scores = _inner_products(self.queries, query_idx, vectors, vector_idx)
            self._keep_best(query_idx, ids[vector_idx], scores)
            required_radii = self._radii(max_norm)[active]
            needs_widening = radii < required_radii
            active = active[needs_widening]
            seen_bits = candidate_bits[needs_widening]
            radii = np.minimum(radii * RADIUS_GROWTH, required_radii)[needs_widening]

    def _cosines(self, max_norm: float) -> np.ndarray:
        """Return the cosine a transformed vector needs to tie with each query's k-th neighbour."""
        return np.maximum(self.bars / self.lengths / max_norm, -1)

    def _radii(self, max_norm: float) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * self._cosines(max_norm), 0)) + RADIUS_SLACK

    def _verify(
        self,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose inner product is at least that of the query's k-th neighbour."""
        self.verified += len(query_idx)
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), PAIRS_AT_ONCE):
            chunk = slice(start, start + PAIRS_AT_ONCE)
            pairs = self.queries.take(query_idx[chunk], 0), vectors.take(
                vector_idx[chunk], 0
            )
            scores[chunk] = np.einsum("ij,ij->i", *pairs)
        meets_min_score = (
            scores >= (self.bars - ROUNDING * max_norm * self.lengths)[query_idx]
        )
        return query_idx[meets_min_score], vector_idx[meets_min_score]

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_eligible = (scores >= self.bars[query_idx]) & (
            ids != self.own_ids[query_idx]
        )
        changed, new_counts = np.unique(query_idx[is_eligible], return_counts=True)

        k = self.scores.shape[1]
        group_keys = np.append(np.repeat(changed, k), query_idx[is_eligible])
        ids = np.append(self.ids[changed], ids[is_eligible])
        scores = np.append(self.scores[changed], scores[is_eligible])
        top_k_positions = concat_ranges(
            offsets(new_counts + k)[:-1], np.full(len(changed), k)
        )
        top_k_idx = np.lexsort((ids, -scores, group_keys))[top_k_positions].reshape(
            -1, k
        )
        self.ids[changed], self.scores[changed] = ids[top_k_idx], scores[top_k_idx]
        self.bars[changed] = np.maximum(self.bars[changed], self.scores[changed, -1])


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs, summing in a fixed order so equal vectors always tie."""
    scores = np.empty(len(left_rows))
    for start in range(0, len(scores), PAIRS_AT_ONCE):
        chunk = slice(start, start + PAIRS_AT_ONCE)
        terms = left.take(left_rows[chunk], 0) * right.take(right_rows[chunk], 0)
        scores[chunk] = terms.cumsum(axis=1)[:, -1]
    return scores
