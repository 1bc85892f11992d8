import math
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from tests.compare import values
from tests.llm.texts import row_multiset, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.collisions import (
    CELL_WIDTH,
    WINDOW,
    LshParameters,
    TopKSearch,
    Shell,
    members_in_at_least,
)
from tidemark.llm.inputs import read_corpus
from tidemark.llm.neighbours import IndexConfig, measure_recall, nearest_neighbours

VECTORS = "vec_id long, embedding array<double>"


def inner_product(left, right):
    return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(left, right), 0.0)


def brute_force_neighbours(rows, k):
    """Return the exact top-k neighbours of each valid vector whose ID is a multiple of 20."""
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None and vector and any(vector)
        if all(x is not None and math.isfinite(x) for x in vector)
    }
    neighbours = Counter()
    for query_id, query_vector in (row for row in valid_rows if row[0] % 20 == 0):
        candidates = (
            row
            for row in valid_rows
            if row[0] != query_id and len(row[1]) == len(query_vector)
        )
        top_k = sorted(
            (-inner_product(query_vector, vector), vec_id)
            for vec_id, vector in candidates
        )[:k]
        neighbours.update(
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        )
    return neighbours


def search_neighbours(frames, rows, k, **indexing):
    embeddings = with_conflicting_columns(frames.of(VECTORS, rows)).repartition(3)
    embeddings = embeddings.withColumn("shard", embeddings.lot)
    query_vectors = embeddings.filter("vec_id % 20 = 0")
    return nearest_neighbours(embeddings, query_vectors, k, IndexConfig(**indexing))


def unpack_bitsets(bitsets):
    return np.unpackbits(bitsets.view(np.uint8), axis=-1, bitorder="little").astype(
        bool
    )


@pytest.mark.parametrize("threshold", [0, 1, 7, 8, 9, 16])
def test_bit_sliced_counting_matches_naive_counting(threshold):
    bitsets = np.random.default_rng(0).integers(2**64, size=(16, 5, 3), dtype=np.uint64)
    expected = unpack_bitsets(bitsets).sum(axis=0) >= threshold
    assert (unpack_bitsets(members_in_at_least(bitsets, threshold)) == expected).all()


def test_candidates_are_vectors_meeting_collision_threshold():
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lsh_params = LshParameters.drawn(8, 32, recall=0.9, seed=0)
    radii = np.linspace(0.1, 2, 70)
    projected = vectors @ lsh_params.projections[:-1]
    window_excess = (
        np.abs(projected[:70, None] - projected) - WINDOW * radii[:, None, None]
    )
    collision_counts = (
        (window_excess <= tolerance).sum(axis=2) for tolerance in (0, CELL_WIDTH)
    )
    required, allowed = (count >= lsh_params.threshold for count in collision_counts)
    actual = unpack_bitsets(
        Shell(vectors, 1.0, lsh_params).candidates(projected[:70], radii)
    )[:, :200]
    assert (required <= actual).all() and (actual <= allowed).all()


@pytest.mark.parametrize("shape", ["sphere", "lengths", "clusters", "wide", "flat"])
def test_reaches_target_recall_while_verifying_a_fraction_of_pairs(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, {"wide": 200, "flat": 3}.get(shape, 64)))
    if shape == "clusters":
        vectors += 2 * vectors[rng.integers(100, size=len(vectors))]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "lengths":
        vectors *= rng.lognormal(size=(len(vectors), 1))
    ids = np.arange(len(vectors))
    config = IndexConfig()
    lsh_params = LshParameters.drawn(
        vectors.shape[1], config.projections, config.recall, config.seed
    )
    search = TopKSearch(ids[:200], vectors[:200], 20, lsh_params)
    search.visit(ids, vectors)

    products = vectors[:200] @ vectors.T
    np.fill_diagonal(products, -np.inf)
    exact = np.argsort(-products, axis=1)[:, :20]
    hits = sum(
        len(set(actual) & set(expected)) for actual, expected in zip(search.ids, exact)
    )
    assert hits >= 0.97 * exact.size
    assert search.verified < (0.7 if shape == "wide" else 0.15) * products.size


def test_score_threshold_from_other_shards_prunes_candidates_and_preserves_recall():
    vectors = np.random.default_rng(4).normal(size=(24_100, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors, shard, previous_shards = np.split(vectors, [100, 3100])
    thresholds = np.sort(query_vectors @ previous_shards.T)[:, -20]
    lsh_params = LshParameters.drawn(64, 256, 0.98, seed=0)
    baseline, pruned = (
        TopKSearch(np.full(100, -1), query_vectors, 20, lsh_params, threshold)
        for threshold in (-np.inf, thresholds)
    )
    for search in (baseline, pruned):
        search.visit(np.arange(len(shard)), shard)

    expected_count = np.count_nonzero(query_vectors @ shard.T >= thresholds[:, None])
    assert (
        0.97 * expected_count
        <= np.isfinite(pruned.scores).sum()
        <= expected_count
        < baseline.scores.size / 4
    )
    assert pruned.verified < baseline.verified / 3


def test_ties_across_search_rounds_resolve_to_smallest_ids(frames):
    rows = [(n, [float(n % 3), 1.0]) for n in range(300)]
    assert row_multiset(
        search_neighbours(frames, rows, 4, shard_rows=16)
    ) == brute_force_neighbours(rows, 4)


def test_sample_search_has_high_recall_and_exact_scores(spark, large_sample_dir):
    rows = values(
        read_corpus(spark, large_sample_dir, "embeddings"), "vec_id", "embedding"
    )
    result = queries.approximate_neighbours(spark, large_sample_dir)
    assert result.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    actual = sorted(row_multiset(result))
    exact = brute_force_neighbours(rows, 20)
    vectors = dict(rows)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == inner_product(vectors[query_id], vectors[n])
        for query_id, _, n, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.97 * len(exact)


def test_results_merged_across_shards_and_blocks_match_brute_force(frames):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(700, 6)).tolist()))
    exact = search_neighbours(frames, rows, 5, recall=1, shard_rows=30)
    assert row_multiset(exact) == brute_force_neighbours(rows, 5)
    assert (
        measure_recall(search_neighbours(frames, rows, 5, shard_rows=200), exact)
        >= 0.95
    )
    assert measure_recall(exact.filter("rank < 5"), exact) == pytest.approx(0.8)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(frames):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=10)]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (0, [0.0, 2.0]),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [
        (-20, [-1e30, 1e-30]),
        (2, [1e-30, 0.0]),
        (40, [1.0]),
        (41, [-3.0]),
        (60, [1.0] * 3),
    ]
    actual = row_multiset(search_neighbours(frames, rows, 20))
    assert actual == brute_force_neighbours(rows, 20)
    assert Counter(row[0] for row in actual.elements()) == {0: 6, -20: 4, 40: 1}


def test_ties_among_many_identical_vectors_resolve_to_smallest_ids(frames):
    random_vectors = np.random.default_rng(3).normal(size=(3000, 8)).tolist()
    rows = [
        (n, [3.0] * 8 if n % 3 == 0 else vector)
        for n, vector in enumerate(random_vectors)
    ]
    result = search_neighbours(frames, rows, 3, shard_rows=1500).filter(
        "query_id IN (0, 60)"
    )
    assert values(result, "query_id", "rank", "vec_id") == [
        *((0, rank, 3 * rank) for rank in (1, 2, 3)),
        *((60, rank, 3 * rank - 3) for rank in (1, 2, 3)),
    ]


def test_empty_input_returns_no_rows(spark, frames, corpus_dir):
    assert queries.approximate_neighbours(spark, corpus_dir()).isEmpty()
    assert search_neighbours(frames, [(1, [1.0])], 5).isEmpty()
    assert nearest_neighbours(
        frames.of(VECTORS, []), frames.of(VECTORS, [(1, [1.0])])
    ).isEmpty()
