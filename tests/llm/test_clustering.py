import hashlib
import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import values
from tests.llm.texts import row_multiset, with_conflicting_columns
from tidemark.llm import bit_planes, queries
from tidemark.llm.clustering import Centroids, cluster_embeddings
from tidemark.llm.inputs import read_corpus

VECTORS = "vec_id long, embedding array<double>"
COMPONENT = (
    st.integers(-70, 70) | st.integers(-(2**30), 2**30) | st.integers(-(2**70), 2**70)
)
MATRIX = st.lists(st.lists(COMPONENT, min_size=3, max_size=3), min_size=1, max_size=4)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def as_long(number):
    return number if number < 2**63 else None


def reference_k_means(rows, clusters=16, dimensions=64):
    """Compute the expected rows of the built-in clustering query using Python integers."""
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vector and len(vector) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        quantized, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"))
    )
    centroids = [vector for _, vector in sorted_by_hash[:clusters]]

    def assign_clusters():
        return [
            min((distance(v, c), n) for n, c in enumerate(centroids))
            for _, v in quantized
        ]

    for _ in range(3):
        assignments = assign_clusters()
        for cluster_id in {cluster_id for _, cluster_id in assignments}:
            members = [
                vector
                for (_, vector), (_, label) in zip(quantized, assignments)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments, inertia = assign_clusters(), Counter()
    for sq_dist, cluster_id in assignments:
        inertia[cluster_id] += sq_dist
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (vec_id, n, *map(as_long, (sq_dist, inertia[n], inertia.total())), digests[n])
        for (vec_id, _), (sq_dist, n) in zip(quantized, assignments)
    )


def run_clustering(frames, rows, **parameters):
    embeddings = with_conflicting_columns(frames.of(VECTORS, rows)).repartition(3)
    centroids, assignments = cluster_embeddings(embeddings, **parameters)
    digests = centroids.digests()
    return Counter(
        (*row, digests[row[1]]) for row in row_multiset(assignments).elements()
    )


@given(MATRIX, MATRIX)
def test_popcount_distances_are_exact_at_any_bit_width(vectors, centroids):
    left, right = (
        bit_planes.pack(np.array(rows, object)) for rows in (vectors, centroids)
    )
    round_tripped = bit_planes.from_lists(bit_planes.to_lists(left), dimensions=3)
    expected = [
        [distance(vector, centroid) for centroid in centroids] for vector in vectors
    ]
    assert bit_planes.squared_distances(round_tripped, right).tolist() == expected


def test_vectors_are_stored_with_minimal_bit_planes():
    planes = bit_planes.pack(np.array([[0] * 64, [-1] * 64, [1] * 64, [-32, 31] * 32]))
    assert bit_planes.to_lists(planes).value_lengths().to_pylist() == [1, 1, 2, 6]


def test_sample_clustering_matches_reference_k_means(spark, sample_dir):
    rows = values(read_corpus(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    result = queries.centroid_clustering(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,"
        "inertia:bigint,centroid_sha256:string>"
    )
    assert row_multiset(result) == reference_k_means(rows)


@pytest.mark.parametrize("dimensions", [2, 64, 100])
def test_handles_invalid_rows_ties_and_empty_clusters(frames, dimensions):
    rng = random.Random(dimensions)
    padding = [0.5] * (dimensions - 1)
    vectors = [
        [rng.choice([-1, -0.01, 0, 0.26, 1]) for _ in range(dimensions)]
        for _ in range(9)
    ]
    rows = [(n, rng.choice(vectors)) for n in range(-20, 60)]
    invalid = [
        None,
        [],
        padding,
        [*padding, 1, 1],
        *([x, *padding] for x in (None, math.nan, -math.inf)),
    ]
    rows += [
        *rows[:30],
        (None, vectors[0]),
        (None, vectors[1]),
        *enumerate(invalid, start=100),
    ]
    actual = run_clustering(frames, rows, dimensions=dimensions)
    assert actual == reference_k_means(rows, dimensions=dimensions)
    assert actual.total() == 112


def test_large_components_cluster_correctly_when_sums_overflow(frames):
    rows = list(
        enumerate([[0.0], [0.5], [3e7], [-3e7], [1e30], [2e30], [-3e38], [1e300]])
    )
    actual = run_clustering(frames, rows, clusters=3, dimensions=1)
    assert actual == reference_k_means(rows, clusters=3, dimensions=1)
    assert {row[4] for row in actual} == {None}


def test_task_aggregates_batches_with_different_bit_widths(frames, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rows = [(n, [(-1.5) ** (n % 17), n / 9]) for n in range(90)]
    actual = run_clustering(frames, rows, clusters=4, dimensions=2)
    assert actual == reference_k_means(rows, clusters=4, dimensions=2)


def test_stops_early_when_centroids_converge(frames):
    embeddings = frames.of(VECTORS, [(1, [0.0]), (2, [1.0])])
    centroid_history = []

    def record_iteration(centroids, vectors, original_refined=Centroids.refined):
        centroid_history.append(centroids.components.tolist())
        return original_refined(centroids, vectors)

    with patch.object(Centroids, "refined", record_iteration):
        cluster_embeddings(embeddings, clusters=1, iterations=50, dimensions=1)
    assert centroid_history[1:] == [[[32]]]


def test_each_vector_is_a_centroid_when_fewer_vectors_than_clusters(frames):
    actual = run_clustering(frames, [(1, [0.1]), (2, [0.9])], dimensions=1)
    assert sorted(row[1:5] for row in actual) == [(0, 0, 0, 0), (1, 0, 0, 0)]


def test_empty_table_returns_no_rows(spark, corpus_dir):
    assert queries.centroid_clustering(spark, corpus_dir()).isEmpty()
