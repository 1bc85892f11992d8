import pytest
from pyspark.sql import functions as F

from tests.compare import executed_plan, only, values
from tidemark.distributed.joins import LookupJoin, broadcast_limit, combine_summaries
from tidemark.distributed.questions import DistinctRequests

LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(frames):
    return frames.of(
        "id int, key string", enumerate(["hot"] * 400 + ["cold", "unknown", None])
    )


@pytest.fixture
def lookup(frames):
    notes_df = frames.of(
        "key string, note string", [("hot", "x" * 2000), ("cold", None)]
    )
    return LookupJoin(notes_df, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, no_broadcast, how):
    salted_df = lookup.join(facts, "id", how)
    unsalted_df = facts.join(lookup.rows, "key", how)
    assert values(salted_df, *salted_df.columns) == values(
        unsalted_df, *unsalted_df.columns
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("4k", "BroadcastHashJoin"), ("1k", "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_fits_threshold(
    facts, lookup, configure, limit, join
):
    configure(LIMIT, limit)
    assert join in executed_plan(lookup.join(facts, "id"))


def test_salting_spreads_hot_key_across_partitions(
    facts, lookup, no_broadcast, many_partitions
):
    joined_df = lookup.join(facts, "id").withColumn("task", F.spark_partition_id())
    assert max(values(joined_df.groupBy("task").count(), "count")) < 400 / 3


def test_spreads_hot_key_without_replicating_large_lookup(
    spark, no_broadcast, many_partitions
):
    large_lookup = LookupJoin(spark.range(200_000).toDF("key"), ["key"])
    facts_df = spark.range(9000).selectExpr("id", "int(if(id % 3 = 0, 7, id)) AS key")
    joined_df = large_lookup.join(facts_df, "id").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = values(
        joined_df.filter("key = 7").groupBy("task").count(), "count"
    )
    assert joined_df.count() == 9000
    assert sum(partition_sizes) == 3001 and max(partition_sizes) < 9000 / 8


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("4096b", 4096), ("2MB", 2 << 20)]
)
def test_broadcast_limit_parses_size_units(spark, configure, setting, size):
    configure(LIMIT, setting)
    assert broadcast_limit(spark) == size


def test_combine_summaries_returns_nulls_for_empty_summary(frames):
    combined_df = combine_summaries(
        frames.of("a int", [(1,)]), frames.of("b string", [])
    )
    assert only(combined_df) == {"a": 1, "b": None}


def test_each_request_gets_top_rows_up_to_its_limit(
    frames, many_partitions, no_broadcast
):
    requests = [
        (1, "hot", 1),
        (2, "hot", 333),
        (3, "hot", 2**63 - 1),
        (4, "cold", 5),
        (5, "none", 5),
    ]
    counts = {"hot": 1000, "cold": 3, "none": 0}
    requests_df = frames.of("request int, key string, size bigint", requests)
    df = frames.of(
        "key string, n int", [(key, n) for key in counts for n in range(counts[key])]
    )

    deduped = DistinctRequests(requests_df, "request", ["key"], limit=F.col("size"))
    matches_df = df.join(deduped.distinct, "key").select("question", "n")
    result_df = deduped.answer(matches_df, [F.desc("n")])

    assert values(result_df, "request", "ordinal", "n") == [
        (request_id, ordinal, counts[key] - ordinal)
        for request_id, key, limit in requests
        for ordinal in range(1, min(limit, counts[key]) + 1)
    ]


def test_hot_request_results_are_spread_across_partitions(
    spark, configure, many_partitions
):
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    deduped = DistinctRequests(
        spark.range(5000).withColumn("key", F.lit("hot")), "id", ["key"]
    )
    matches_df = deduped.distinct.select("question", F.lit("answer").alias("text"))
    result_df = deduped.answer(matches_df, ["text"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = values(result_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 5000 / 3
