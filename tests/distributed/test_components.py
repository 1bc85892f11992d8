from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest

from tests.compare import values
from tidemark.distributed import components
from tidemark.distributed.components import LINKS_PER_TASK, connected_components


def compute_components(frames, edges, links_per_task=LINKS_PER_TASK):
    labels_df = connected_components(
        frames.of("source int, target int", edges), links_per_task
    )
    groups = defaultdict(list)
    for node, component in values(labels_df, "node", "component"):
        groups[component].append(node)
    return sorted(groups.values())


def reference_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, groups))


@pytest.mark.parametrize("links_per_task", [LINKS_PER_TASK, 50])
def test_matches_reference_on_chain_star_and_random_graphs(frames, links_per_task):
    rng = Random(0)
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, node) for node in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges = (
        chain
        + star
        + random_edges
        + [(target, source) for source, target in chain[:50]]
    )
    rng.shuffle(edges)
    assert compute_components(frames, edges, links_per_task) == reference_components(
        edges
    )


def test_finds_components_with_broadcast_disabled(frames, no_broadcast):
    edges = [(1, 2), (2, 3), (3, 1), (7, 8)]
    assert compute_components(frames, edges, links_per_task=1) == [[1, 2, 3], [7, 8]]


@pytest.mark.parametrize("links_per_task", [LINKS_PER_TASK, 300])
def test_job_count_per_iteration_is_bounded(spark, frames, monkeypatch, links_per_task):
    choose_parents_spy = Mock(wraps=components._choose_parents)
    monkeypatch.setattr(components, "_choose_parents", choose_parents_spy)
    chain = [(node, node + 1) for node in range(1000)]
    job_group = f"components-{links_per_task}"
    spark.sparkContext.setJobGroup(job_group, "")
    try:
        connected_components(frames.of("source int, target int", chain), links_per_task)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
    assert choose_parents_spy.call_count <= (3 if links_per_task < len(chain) else 0)
    assert len(job_ids) <= 5 + 16 * choose_parents_spy.call_count


def test_self_loop_produces_no_components(frames):
    assert compute_components(frames, [(1, 1)]) == []
