"""k-means over quantised embeddings, using exact integer arithmetic on bit planes.

Vectors are packed once, to about a fifth of their original size, and each iteration reads only the
planes. Tasks emit per-cluster bit counts, so iterations never shuffle or collect vectors, and the
result is independent of partitioning.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.llm import bit_planes
from tidemark.llm.vectors import as_matrix, embedding, vec_id

# Number of vector-centroid distances a task computes at a time.
PAIRS_PER_BATCH = 2**15
MAX_LONG = 2**63 - 1
# Sentinel plane index used to report a cluster's size alongside its bit counts.
SIZE = -1


def quantise(
    embeddings: DataFrame, dimensions: int = 64, scale: float = 64
) -> DataFrame:
    """Quantise valid embeddings as ``floor(scale * x)``, returning ``vec_id`` and bit ``planes``.

    A vector is valid if it has exactly ``dimensions`` components, all non-null and finite after
    scaling. Ids may be null or duplicated, and other columns are ignored.
    """
    if dimensions < 1 or not 0 < scale < math.inf:
        raise ValueError("dimensions and scale must be positive")
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component * scale) < math.inf
    )
    vectors = embeddings.select(vec_id(), embedding())
    return vectors.filter((F.size("embedding") == dimensions) & is_finite).mapInArrow(
        partial(_quantise_batches, dimensions=dimensions, scale=scale),
        "vec_id long, planes array<long>",
    )


@dataclass(frozen=True)
class Centroids:
    """Integer centroids, with one row of ``components`` per cluster."""

    components: np.ndarray

    @classmethod
    def seeded(
        cls, vectors: DataFrame, dimensions: int, clusters: int, seed: int
    ) -> Self:
        """Initialise centroids from the first vectors ordered by SHA-256 of ``<seed>:<vec_id>``.

        Null ids sort last, and ties between duplicate ids are broken by ``planes``.
        """
        sort_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        sample = (
            vectors.orderBy(sort_key.asc_nulls_last(), "planes")
            .limit(clusters)
            .toArrow()
        )
        planes = bit_planes.from_lists(sample["planes"].combine_chunks(), dimensions)
        components = np.zeros((len(planes), dimensions), object)
        for cluster in range(len(planes)):
            counts = bit_planes.signed_bit_counts(
                planes[cluster : cluster + 1], dimensions
            )
            components[cluster] = sum(
                row << p for p, row in enumerate(counts.astype(object))
            )
        return cls(components)

    def refined(self, vectors: DataFrame) -> Self:
        """Recompute centroids as the floor of each cluster's exact mean; skip empty clusters."""
        schema = "cluster long, plane long, component long, count long"
        counts = vectors.select("planes").mapInArrow(self._bit_counts, schema)
        totals = counts.groupBy("cluster", "plane", "component").sum("count").toArrow()
        sums, sizes = np.zeros_like(self.components), {}
        for cluster, plane, component, count in zip(*totals.to_pydict().values()):
            if plane == SIZE:
                sizes[cluster] = count
            else:
                sums[cluster, component] += count << plane
        updated = self.components.copy()
        for cluster, size in sizes.items():
            updated[cluster] = sums[cluster] // size
        return type(self)(updated)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return each quantised vector's ``vec_id``, nearest ``cluster`` and squared ``distance``.

        Ties go to the lowest cluster id. A distance that overflows a long is null, but the cluster
        assignment is still exact.
        """
        return vectors.mapInArrow(
            self._assignments, "vec_id long, cluster int, distance long"
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated decimal components."""
        texts = (",".join(map(str, centroid)) for centroid in self.components)
        return [hashlib.sha256(text.encode()).hexdigest() for text in texts]

    def _nearest(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's planes, and each vector's nearest cluster and squared distance."""
        planes = bit_planes.from_lists(batch["planes"], self.components.shape[1])
        means = bit_planes.pack(self.components)
        clusters = []
        distances = []
        for chunk in np.array_split(
            planes, math.ceil(len(planes) * len(means) / PAIRS_PER_BATCH)
        ):
            distance_matrix = bit_planes.squared_distances(chunk, means)
            clusters.append(distance_matrix.argmin(axis=1))
            distances.append(distance_matrix.min(axis=1))
        return planes, np.concatenate(clusters), np.concatenate(distances)

    def _assignments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, clusters, distances = self._nearest(batch)
            overflow = distances > MAX_LONG
            distance_col = pa.array(
                np.where(overflow, 0, distances).astype(np.int64), mask=overflow
            )
            columns = [batch["vec_id"], clusters.astype(np.int32), distance_col]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    def _bit_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate bit counts per partition, so output size does not grow with the row count."""
        totals = defaultdict(partial(np.zeros, self.components.shape, np.int64))
        for batch in filter(len, batches):
            planes, clusters, _ = self._nearest(batch)
            for cluster in np.unique(clusters):
                members = planes[clusters == cluster]
                totals[SIZE][cluster, 0] += len(members)
                counts_by_plane = bit_planes.signed_bit_counts(
                    members, self.components.shape[1]
                )
                for plane, counts in enumerate(counts_by_plane):
                    totals[plane][cluster] += counts
        for plane, counts in totals.items():
            clusters, components = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "cluster": clusters,
                    "plane": np.full(len(clusters), plane),
                    "component": components,
                    "count": counts[clusters, components],
                }
            )


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
) -> tuple[Centroids, DataFrame]:
    """Run up to ``iterations`` of k-means and return the centroids and cluster assignments.

    Each row accepted by ``quantise`` gets ``vec_id``, ``cluster``, its squared ``distance``, and
    the per-cluster and overall sums of that distance, ``cluster_inertia`` and ``inertia``. A sum
    that overflows a long is null. Rows are not deduplicated. With fewer vectors than ``clusters``,
    there is one centroid per vector, so empty input produces no centroids and no rows.
    """
    if clusters < 1 or iterations < 0:
        raise ValueError("clusters must be positive, and iterations not negative")
    vectors = checkpoint(quantise(embeddings, dimensions, scale))
    centroids = Centroids.seeded(vectors, dimensions, clusters, seed)
    for _ in range(iterations):
        previous = centroids
        centroids = centroids.refined(vectors)
        # The arithmetic is exact, so unchanged centroids mean k-means has converged.
        if np.array_equal(previous.components, centroids.components):
            break
    return centroids, _with_inertia(checkpoint(centroids.assign(vectors)), clusters)


def _with_inertia(assignments: DataFrame, clusters: int) -> DataFrame:
    overflow_sentinel = F.lit(str(MAX_LONG + 1)).cast("decimal(28,0)")
    distance = F.coalesce(F.col("distance").cast("decimal(28,0)"), overflow_sentinel)
    sums = dict(assignments.groupBy("cluster").agg(F.sum(distance)).collect())
    inertias = [int(sums.get(cluster, 0)) for cluster in range(clusters)]
    return assignments.withColumns(
        {
            "cluster_inertia": F.lit(list(map(str, inertias)))[
                F.col("cluster")
            ].try_cast("long"),
            "inertia": F.lit(str(sum(inertias))).try_cast("long"),
        }
    )


def _quantise_batches(
    batches: Iterable[pa.RecordBatch], dimensions: int, scale: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        planes = bit_planes.pack(
            np.floor(scale * as_matrix(batch["embedding"], dimensions))
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "planes": bit_planes.to_lists(planes)}
        )
