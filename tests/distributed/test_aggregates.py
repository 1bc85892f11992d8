import math
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tests.compare import executed_plan, records, values
from tests.rows import ALICE, BOB, CAROL, MONDAY, TICK, snapshot
from tidemark.distributed.newest import newest
from tidemark.distributed.quantiles import exact_quantiles

FRACTIONS = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}


@pytest.mark.parametrize("columns", [["balance"], ["balance", "symbol"]])
def test_newest_selects_latest_timestamp_then_highest_id(frames, columns):
    pre_epoch = datetime(1901, 1, 1, tzinfo=UTC)
    rows = [
        snapshot(MONDAY, 1, id=-(2**63)),
        snapshot(MONDAY - TICK, 0, id=2**63 - 1),
        snapshot(MONDAY, 0, wallet=BOB, id=-2),
        snapshot(MONDAY, 1, wallet=BOB, id=-1),
        snapshot(pre_epoch, 0, wallet=CAROL, id=9),
        snapshot(pre_epoch + TICK, 1, wallet=CAROL, id=8),
    ]
    latest_df = newest(frames.snapshots(rows), ["wallet"], columns)
    assert values(latest_df, "wallet", "balance") == [(ALICE, 1), (BOB, 1), (CAROL, 1)]


def test_newest_avoids_sort_for_numeric_columns(frames):
    plan = executed_plan(
        newest(frames.snapshots([snapshot(0)]), ["wallet"], ["balance"])
    )
    assert "partial_max_by" in plan
    assert "Sort" not in plan


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_quantiles_are_exact_across_slices(frames, many_partitions, configure, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    rng = Random(0)
    groups = {
        "spread": [Decimal(rng.randrange(10**9)) for _ in range(5001)],
        "equal as doubles": [Decimal(f"1000000.{n:018d}") for n in range(1000)],
        "mostly one value": [Decimal(rng.choice([5, 5, 5, n])) for n in range(1000)],
        "single": [Decimal(3)],
    }
    rows = [
        (key, *entry) for key, group in groups.items() for entry in enumerate(group)
    ]
    df = frames.of(
        "key string, n int, value decimal(37,18)", rng.sample(rows, len(rows))
    )

    actual = records(exact_quantiles(df, ["key"], "value", FRACTIONS, spread_by="n"))

    assert len(actual) == len(groups)
    for row in actual:
        group = sorted(groups[row.pop("key")])
        ranks = {
            name: math.ceil(fraction * len(group))
            for name, fraction in FRACTIONS.items()
        }
        assert row == {"count": len(group)} | {
            name: group[n - 1] for name, n in ranks.items()
        }
