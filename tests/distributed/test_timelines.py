from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, records, values
from tests.rows import snapshot
from tidemark.distributed.timelines import BORROWED, apply_over_timelines
from tidemark.models.anomalies import snapshot_anomaly_scores
from tidemark.operators.intervals import balance_intervals, time_weighted_balances


@pytest.fixture(scope="module")
def snapshots(frames):
    """Build snapshots skewed towards one series, with dense and sparse hours and many ties."""
    rng = Random(0)
    skewed = [
        snapshot(rng.randrange(300) ** 2 / 10_000, rng.choice([0, 5, 5, 5, 5, 9]))
        for _ in range(600)
    ]
    return frames.snapshots(
        skewed + [snapshot(n % 5, n % 2, wallet=str(n % 37)) for n in range(300)]
    )


def test_skewed_series_is_split_and_lead_crosses_partitions(snapshots, busy_series):
    def add_next_timestamp(timeline):
        next_timestamp = F.lead("queried_at").over(timeline.in_order)
        df = timeline.rows.withColumn("following", next_timestamp).filter(
            ~F.col(BORROWED)
        )
        return df.withColumn("task", F.spark_partition_id())

    result_df = apply_over_timelines(snapshots, ["wallet"], 1, add_next_timestamp)
    rows = values(result_df, "wallet", "queried_at", "id", "following", "task")
    assert len(rows) == 900
    for row, next_row in zip(rows, [*rows[1:], [None]]):
        assert row[3] == (next_row[1] if next_row[0] == row[0] else None)
    wallet_partitions = [(wallet, partition_id) for wallet, *_, partition_id in rows]
    assert max(map(wallet_partitions.count, wallet_partitions)) < 600 / 3


def test_observations_can_be_deduplicated_before_windowing(frames, busy_series):
    input_df = frames.snapshots(
        [*(snapshot(0, n) for n in range(900)), snapshot(0.01, 1000)]
    )
    result_df = apply_over_timelines(
        input_df, ["wallet"], 1, lambda timeline: timeline.rows, repeats=False
    )
    assert values(result_df, "balance") == [899, 1000]


@pytest.mark.parametrize(
    "operator", [balance_intervals, time_weighted_balances, snapshot_anomaly_scores]
)
def test_splitting_skewed_series_preserves_results(request, snapshots, operator):
    expected = records(operator(snapshots))
    request.getfixturevalue("busy_series")
    assert_same(records(operator(snapshots)), expected)
