from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tidemark.distributed.ordering import SLICE, with_running_aggregates, sliced

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, step int, value int"


@pytest.fixture
def rows():
    """Return sorted rows in which one hot key accounts for about half of the data."""
    rng = Random(0)
    keys = rng.choices(["hot", *"abxyz"], weights=[5, 1, 1, 1, 1, 1], k=800)
    return sorted(
        (key, step, rng.randint(-9, 9)) for step, key in enumerate([*keys, "lone"])
    )


def groups(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_hot_key_is_split_into_balanced_slices(frames, rows):
    slice_sizes_df = (
        sliced(frames.of(SCHEMA, rows), ["key"], ["step"]).groupBy(SLICE).count()
    )
    assert max(values(slice_sizes_df, "count")) < len(rows) / 6


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, None), (F.max, max)])
def test_running_aggregates_accumulate_across_slices(frames, rows, aggregate, combine):
    input_df = frames.of(SCHEMA, Random(1).sample(rows, len(rows)))
    totals_df = with_running_aggregates(
        input_df, ["key"], ["step"], aggregate, total=F.col("value")
    )
    assert values(totals_df, "key", "step", "total") == [
        (key, step, total)
        for group in groups(rows)
        for (key, step, _), total in zip(
            group, accumulate((row[2] for row in group), combine)
        )
    ]


def test_running_aggregates_support_global_descending_order(frames, rows):
    ranked_df = with_running_aggregates(
        frames.of(SCHEMA, rows), [], [F.desc("step")], F.sum, rank=F.lit(1)
    )
    assert values(ranked_df, "step", "rank") == [
        (step, len(rows) - step) for step in range(len(rows))
    ]
