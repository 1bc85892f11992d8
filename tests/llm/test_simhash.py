import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.compare import values
from tests.llm.texts import (
    row_multiset,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)
from tidemark.llm.hamming_links import hamming_links, plan_probes
from tidemark.llm.pigeonhole import (
    allocate_thresholds,
    bit_matrix,
    choose_partition_count,
    group_correlated_bits,
)
from tidemark.llm.simhash import drop_near_duplicates, near_duplicates, simhash


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def close_pairs(fingerprints, distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def clustered_fingerprints():
    """Generate chains and loose clusters, with about a third of all values only a few bits apart."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            fingerprints.add(value)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 4), 3)) for _ in range(400)
    }
    return [value - 2**63 for value in fingerprints]


def near_duplicate_documents():
    texts = [
        apply_random_edits(generate_text(300, seed=n // 4), n % 4, seed=n)
        for n in range(40)
    ]
    return [
        *enumerate(texts),
        (50, texts[0].upper()),
        (None, texts[8]),
        *edge_case_documents(),
    ]


def test_shingle_hash_matches_spark_xxhash64(frames):
    (expected,) = frames.evaluate(F.xxhash64("text"), "text string", [("a é c",)])
    assert simhash("A\té\n c".encode(), shingle=4) == expected % 2**64


@pytest.mark.parametrize(
    ("distance", "partitions", "tile"),
    [(4, 3, 1024), (4, 3, 8), (4, 2, 64), (3, 6, 64), (0, 1, 8)],
)
def test_connected_components_match_brute_force(frames, distance, partitions, tile):
    nodes = clustered_fingerprints()
    result = hamming_links(
        frames.of("fingerprint long", zip(nodes)), distance, partitions, tile
    )
    edges = values(result, "source", "target")
    assert reference_components(nodes, edges) == reference_components(
        nodes, close_pairs(nodes, distance)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(frames, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5000")
    nodes = list(range(512))
    result = hamming_links(
        frames.of("fingerprint long", zip(nodes)), distance=4, partitions=3
    )
    edges = values(result, "source", "target")
    assert reference_components(nodes, edges)[0] == set(nodes)
    assert len(edges) < len(close_pairs(nodes, 4)) / 10


def test_threshold_allocation_minimizes_cost_of_exact_search():
    costs = list(np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2))
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs, distance=4)):
        cheapest = min(
            valid_allocations,
            key=lambda allocation: sum(c[row, s] for c, s in zip(costs, allocation)),
        )
        assert tuple(thresholds + 1) == cheapest


def test_larger_corpus_uses_fewer_wider_partitions():
    sizes = (0, 10**6, 10**9, 10**10, 10**11)
    assert [choose_partition_count(count, distance=4) for count in sizes] == [
        3,
        3,
        3,
        2,
        2,
    ]
    assert {choose_partition_count(count, distance=0) for count in sizes} == {1}


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, [20, 41, 63]] = bits[:, [3]]
    groups = group_correlated_bits(bits.T @ bits, len(bits), partitions=4)
    assert sorted(itertools.chain(*groups)) == list(range(64))
    assert any({3, 20, 41, 63} <= set(group) for group in groups)


def test_partition_is_skipped_only_for_fingerprints_in_hot_bucket(frames):
    fingerprints = np.random.default_rng(0).integers(2**64, size=9000, dtype=np.uint64)
    fingerprints[:3000] &= ~np.uint64(2**16 - 1)
    plan = plan_probes(
        frames.of("fingerprint long", zip(fingerprints.view(np.int64).tolist())), 4, 4
    )
    thresholds = allocate_thresholds(
        [part.costs(bit_matrix(fingerprints)) for part in plan.partitions], 4
    )
    assert sorted(plan.partitions[0].bits) == list(range(16))
    assert (thresholds[:3000, 0] == -1).all()
    assert (thresholds[3000:, 0] >= 0).mean() > 0.99


def test_near_duplicate_groups_match_brute_force(corpus, no_broadcast):
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text in near_duplicate_documents()
    ]
    distinct = {fingerprint for _, fingerprint in rows}
    components = reference_components(distinct, close_pairs(distinct, 4))
    assert any(len(members) > 1 for members in components.values())

    def get_min_doc_id(fingerprint):
        return min(
            (i for i, f in rows if f in components[fingerprint] and i is not None),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    )
    assert row_multiset(near_duplicates(corpus(near_duplicate_documents()))) == expected


def test_keeps_one_complete_row_per_group(corpus):
    first = generate_text(400, seed=1)
    second = generate_text(400, seed=2)
    rows = [
        (1, first),
        (1, first),
        (2, first + " more"),
        (None, second),
        (None, second.upper()),
    ]
    documents = corpus([*rows, (3, None), (4, " "), (1, "other")])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert row_multiset(deduplicated.select("doc_id", F.lower("text"))) == Counter(
        [(1, first), (None, second), (3, None), (1, "other")]
    )


def test_empty_input_returns_no_groups(corpus):
    assert near_duplicates(corpus([])).isEmpty()
