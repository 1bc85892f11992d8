"""Plan bucket probes for 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1. If the thresholds sum
to ``distance - m + 1``, any fingerprint within ``distance`` is within the threshold in at least
one partition. Every such allocation is therefore exact, so each fingerprint uses the one that
minimises its estimated number of candidates.
See Qin et al., "GPH: similarity search in Hamming space", ICDE 2018.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np

from tidemark.llm.arrays import hash_pairs

BITS = 64
# Maximum subpartition width. Candidate counts are estimated from one histogram per subpartition.
SUBPARTITION_BITS = 11
# Shuffling and sorting one probe takes about as long as verifying this many candidates.
PROBE_COST = 50
PROBE_BATCH_SIZE = 2**19


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    raw_bytes = np.ascontiguousarray(fingerprints, "<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def choose_partition_count(count: int, distance: int) -> int:
    """Return the lowest-cost partition count for ``count`` uniformly distributed fingerprints.

    Candidates grow with corpus size and probes do not, so a larger corpus needs fewer, wider
    partitions. The count is capped where each threshold is about 1; more partitions would leave no
    threshold budget to reallocate away from a skewed one.
    """

    def estimate_cost(partitions: int) -> float:
        widths = map(len, np.array_split(range(BITS), partitions))
        radius_counts = map(len, np.array_split(range(distance + 1), partitions))
        return sum(
            math.comb(width, radius) * (PROBE_COST + count / 2.0**width)
            for width, num_radii in zip(widths, radius_counts)
            for radius in range(num_radii)
        )

    return min(range(1, distance // 2 + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, partitions: int
) -> list[list[int]]:
    """Split the bits into partitions of near-equal size, keeping correlated bits together.

    ``cooccurrence[i, j]`` is how many of the ``count`` fingerprints have both bits set. Correlated
    bits make a partition's buckets dense for some fingerprints and sparse for others, and
    non-uniform thresholds exploit that skew.
    """
    joint_probs = cooccurrence / max(count, 1)
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(correlation, 0)

    remaining, groups = list(range(BITS)), []
    for size in map(len, np.array_split(range(BITS), partitions)):
        group = [
            remaining.pop(
                correlation[np.ix_(remaining, remaining)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                remaining.pop(
                    correlation[np.ix_(group, remaining)].sum(axis=0).argmax()
                )
            )
        groups.append(group)
    return groups


def split_partition(bits: Sequence[int]) -> list[np.ndarray]:
    """Split a partition's bits into subpartitions small enough for a histogram."""
    return np.array_split(bits, math.ceil(len(bits) / SUBPARTITION_BITS))


def subpartition_values(bits: np.ndarray, subpartition: np.ndarray) -> np.ndarray:
    """Return the integer value of a subpartition's bits for each row of a ``bit_matrix``."""
    return bits[:, subpartition] @ (1 << np.arange(len(subpartition)))


class BitPartition:
    """A subset of the fingerprint bits, with the corpus distribution of each subpartition."""

    def __init__(
        self, bits: list[int], histograms: Sequence[np.ndarray], distance: int
    ) -> None:
        self.bits = bits
        self.mask = np.uint64(sum(1 << bit for bit in bits))
        self._count = histograms[0].sum()
        self._rings = [_rings(histogram, distance) for histogram in histograms]
        self._probes = list(
            accumulate(math.comb(len(bits), d) for d in range(distance + 1))
        )

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the cost, in candidates, of thresholds -1, 0, 1, ... per ``bit_matrix`` row.

        Subpartitions are assumed to be independent, so their distance distributions are convolved.
        """
        width = len(self._probes)
        pmf = np.tile(np.eye(1, width), (len(bits), 1))
        for subpartition, distributions in zip(split_partition(self.bits), self._rings):
            sub_pmf = distributions[subpartition_values(bits, subpartition)]
            pmf = np.column_stack(
                [
                    (pmf[:, : d + 1] * sub_pmf[:, d::-1]).sum(axis=1)
                    for d in range(width)
                ]
            )
        costs = self._count * pmf.cumsum(axis=1) + PROBE_COST * np.array(
            self._probes, float
        )
        return np.column_stack([np.zeros(len(bits)), costs])

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        subsets = (
            bits
            for size in range(threshold + 1)
            for bits in combinations(self.bits, size)
        )
        return np.array([sum(1 << bit for bit in bits) for bits in subsets], np.uint64)


def _rings(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the corpus fraction at Hamming distances 0 to ``distance`` per subpartition value."""
    values = np.arange(len(histogram))
    fractions = np.zeros((len(values), distance + 1))
    fractions[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(values).bit_length() - 1):
        fractions[:, 1:] += fractions[values ^ (1 << bit), :-1]
    return fractions


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return the minimum-cost exact thresholds per fingerprint, one column per partition.

    ``costs`` holds the result of ``BitPartition.costs`` for each partition. Measured as offsets
    from -1, the thresholds must sum to ``distance + 1``. Dynamic programming finds the minimum
    cost of each sum, adding one partition at a time.
    """
    best, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : total + 1] + best[:, total::-1] for total in range(distance + 2)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        best = np.column_stack([option.min(axis=1) for option in options])

    rows = np.arange(len(best))
    remaining = np.full(len(best), distance + 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[rows, remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Generates index postings and probes as (bucket ids, fingerprints) array pairs."""

    partitions: Sequence[BitPartition]
    distance: int

    def postings(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield postings that index each fingerprint once per partition."""
        for partition in self.partitions:
            yield hash_pairs(
                fingerprints & partition.mask, partition.mask
            ), fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probes for all buckets within each fingerprint's allocated thresholds."""
        bits = bit_matrix(fingerprints)
        allocation = allocate_thresholds(
            [part.costs(bits) for part in self.partitions], self.distance
        )
        for partition, thresholds in zip(self.partitions, allocation.T):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = partition.flips(threshold)
                queries = fingerprints[thresholds == threshold]
                batch_size = math.ceil(PROBE_BATCH_SIZE / len(masks))
                for batch in np.split(
                    queries, range(batch_size, len(queries), batch_size)
                ):
                    values = ((batch & partition.mask)[:, None] ^ masks).ravel()
                    yield hash_pairs(values, partition.mask), np.repeat(
                        batch, len(masks)
                    )
