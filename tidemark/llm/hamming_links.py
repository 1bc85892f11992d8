"""Link 64-bit fingerprints within a given Hamming distance without enumerating all pairs."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.components import min_component_labels
from tidemark.distributed.joins import LookupJoin
from tidemark.llm import pigeonhole
from tidemark.llm.arrays import chunk_slices, concat_ranges
from tidemark.llm.pigeonhole import BITS, SUBPARTITION_BITS, BitPartition, ProbePlan
from tidemark.session import get_max_shuffle_partitions

PAIRS_PER_BATCH = 2**19


def hamming_links(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``(source, target)`` edges that connect fingerprints within ``distance`` bits.

    The edges have the same connected components as the full set of matching pairs.
    ``fingerprints`` must have distinct values in its ``fingerprint`` column and is scanned several
    times. Skewed buckets with more than ``tile_size`` postings or probes are split into a grid of
    tiles across tasks. Each task reduces its verified pairs to a forest before the next shuffle.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_probes(fingerprints, distance, partitions)
    # Each fingerprint expands to dozens of entries, so use more tasks than the input size suggests.
    repartitioned = fingerprints.repartition(
        get_max_shuffle_partitions(fingerprints.sparkSession)
    )
    entries = repartitioned.mapInArrow(
        partial(_bucket_entries, plan=plan),
        "bucket long, fingerprint long, probes boolean",
    )
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(~F.col("probes")) / tile_size).alias("height"),
            F.ceil(F.count_if("probes") / tile_size).alias("width"),
        )
        .filter("height > 1 OR width > 1")
    )
    height, width = (F.greatest(dim, F.lit(1)) for dim in ("height", "width"))
    row, column = (F.pmod(F.xxhash64("fingerprint"), dim) for dim in (height, width))
    tiles = F.when(
        F.col("probes"), F.sequence(column, height * width - 1, width)
    ).otherwise(F.sequence(row * width, (row + 1) * width - 1))
    return (
        LookupJoin(checkpoint(skewed_buckets), ["bucket"])
        .join(entries, spread_by="fingerprint", how="left")
        .withColumn("tile", F.explode(tiles))
        .select(F.xxhash64("bucket", "tile").alias("tile"), "fingerprint", "probes")
        .repartition("tile")
        # Sort on every column for determinism: a retried task must build the same forests.
        .sortWithinPartitions("tile", "probes", "fingerprint")
        .mapInArrow(partial(_verify, distance=distance), "source long, target long")
    )


def plan_probes(
    fingerprints: DataFrame, distance: int, partitions: int | None
) -> ProbePlan:
    """Partition the bits and estimate bucket sizes from two fixed-size aggregates over all rows.

    ``partitions`` defaults to the lowest-cost partition count for the number of fingerprints.
    """

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        return np.append(bits.T.astype(float) @ bits.astype(float), len(bits))

    moments = _sum_bit_counts(fingerprints, count_bit_pairs)
    cooccurrences = moments[:-1].reshape(BITS, BITS)
    n_fingerprints = int(moments[-1])
    partitions = partitions or pigeonhole.choose_partition_count(
        n_fingerprints, distance
    )
    bit_groups = pigeonhole.group_correlated_bits(
        cooccurrences, n_fingerprints, partitions
    )
    subpartitions = [pigeonhole.split_partition(group) for group in bit_groups]

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        sub_values = (
            pigeonhole.subpartition_values(bits, sub)
            for subs in subpartitions
            for sub in subs
        )
        return np.concatenate(
            [
                np.bincount(values, minlength=2**SUBPARTITION_BITS)
                for values in sub_values
            ]
        )

    histograms = iter(
        _sum_bit_counts(fingerprints, build_histograms).reshape(
            -1, 2**SUBPARTITION_BITS
        )
    )
    return ProbePlan(
        [
            BitPartition(
                group, [next(histograms)[: 2 ** len(sub)] for sub in subs], distance
            )
            for group, subs in zip(bit_groups, subpartitions)
        ],
        distance,
    )


def _sum_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the resulting count vectors."""
    total = count_fn(np.zeros((0, BITS), np.uint8)).astype(np.int64)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(pigeonhole.bit_matrix(_fingerprints_as_uint64(b)))
                for b in batches
            ),
            total,
        )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": counts[nonzero_idx].astype(np.int64)}
        )

    partial_counts = fingerprints.mapInArrow(count_partition, "cell long, count long")
    cell_idx, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
    total[cell_idx.to_numpy()] = sums.to_numpy()
    return total


def _bucket_entries(
    batches: Iterable[pa.RecordBatch], plan: ProbePlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_probe, generate_entries in ((False, plan.postings), (True, plan.probes)):
            for buckets, fingerprints in generate_entries(
                _fingerprints_as_uint64(batch)
            ):
                yield pa.record_batch(
                    {
                        "bucket": buckets.view(np.int64),
                        "fingerprint": fingerprints.view(np.int64),
                        "probes": np.full(len(buckets), is_probe),
                    }
                )


def _verify(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the postings in its tile and emit edges connecting the matches."""
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        fingerprints = _fingerprints_as_uint64(batch)
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        probes = fingerprints[is_probe]
        postings = fingerprints[~is_probe]
        starts = np.searchsorted(tiles[~is_probe], tiles[is_probe], side="left")
        sizes = (
            np.searchsorted(tiles[~is_probe], tiles[is_probe], side="right") - starts
        )
        for chunk in chunk_slices(sizes, PAIRS_PER_BATCH):
            left = np.repeat(probes[chunk], sizes[chunk])
            right = postings[concat_ranges(starts[chunk], sizes[chunk])]
            # Every matching pair is found in both directions, so keep only one.
            is_match = (np.bitwise_count(left ^ right) <= distance) & (left < right)
            if is_match.any():
                endpoints = _to_star_edges(left[is_match], right[is_match])
                yield pa.record_batch(
                    [arr.view(np.int64) for arr in endpoints], ["source", "target"]
                )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = min_component_labels(endpoints.reshape(2, -1), len(nodes))
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
