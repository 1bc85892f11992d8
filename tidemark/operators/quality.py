"""Data quality checks on snapshot history: duplicates, late arrivals and token metadata changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.newest import recency
from tidemark.distributed.ordering import with_running_aggregates
from tidemark.functions.periods import DAY, HOUR, to_micros, utc_date
from tidemark.operators.closes import BY_TOKEN
from tidemark.session import get_max_shuffle_partitions

# Use enough blocks to spread unusually dense id ranges across tasks and avoid skew.
BLOCKS_PER_TASK = 1024
# Ids are unique, so this caps the rows per block even when outliers widen the id range.
MAX_BLOCK_BITS = 24


def duplicate_observations(snapshots: DataFrame) -> DataFrame:
    """Find duplicate observations and identify the record that reports use.

    Duplicates are ``conflicting`` if their balances differ.
    """
    return (
        snapshots.groupBy(*BY_TOKEN, "queried_at")
        .agg(
            F.count("*").alias("copies"),
            F.max("id").alias("kept_id"),
            F.max_by("balance", "id").alias("kept_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("conflicting", F.col("min_balance") != F.col("max_balance"))
    )


def late_arrivals(snapshots: DataFrame) -> DataFrame:
    """Report, per date, how far snapshots lag behind the maximum event time stored before them.

    Watermarks measure the same lag, so the results show how much data a given watermark delay
    would drop. The id range is split into blocks, each seeded with the maximum event time of all
    preceding blocks.
    """
    min_id, max_id = snapshots.agg(F.min("id"), F.max("id")).fillna(0).first()
    num_blocks = BLOCKS_PER_TASK * get_max_shuffle_partitions(snapshots.sparkSession)
    block_bits = min(((max_id - min_id) // num_blocks + 1).bit_length(), MAX_BLOCK_BITS)
    block = F.shiftright("id", block_bits).alias("block")
    event_times = snapshots.select(
        block, "id", F.unix_micros("queried_at").alias("instant")
    )
    # A block's maximum event time applies to all later blocks; block numbers may have gaps.
    probe_and_carry_rows = F.array(
        F.struct(
            "block",
            F.lit(None).cast("bigint").alias("instant"),
            F.lit(True).alias("asks"),
        ),
        F.struct(
            (F.col("block") + 1).alias("block"), "instant", F.lit(False).alias("asks")
        ),
    )
    block_maxima = event_times.groupBy("block").agg(F.max("instant").alias("instant"))
    prefix_maxima = with_running_aggregates(
        block_maxima.select(F.inline(probe_and_carry_rows)),
        [],
        ["block", "asks"],
        F.max,
        instant=F.col("instant"),
    )
    running_window = Window.partitionBy("block").orderBy(F.asc_nulls_first("id"))
    lag = F.col("lag")
    return (
        event_times.unionByName(
            prefix_maxima.filter("asks").drop("asks"), allowMissingColumns=True
        )
        .withColumn("lag", F.max("instant").over(running_window) - F.col("instant"))
        .filter(F.col("id").isNotNull())
        .groupBy(utc_date(F.timestamp_micros("instant")).alias("date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag > to_micros(HOUR)).alias("over_an_hour_late"),
            F.count_if(lag > to_micros(DAY)).alias("over_a_day_late"),
            (F.max(lag) / to_micros(HOUR)).alias("max_lag_hours"),
        )
    )


def token_metadata_history(snapshots: DataFrame) -> DataFrame:
    """List each contract's (symbol, decimals) pairs and the number of contracts sharing the symbol.

    Multiple rows for a contract indicate a rename or snapshots scaled with wrong fallback decimals.
    """
    metadata_keys = ("token_address", "symbol", "decimals")
    metadata_stats = snapshots.groupBy(*metadata_keys).agg(
        F.count("*").alias("records"),
        F.count_distinct("wallet").alias("wallets"),
        F.min("queried_at").alias("first_seen"),
        F.max("queried_at").alias("last_seen"),
        F.max(recency()).alias("recency"),
    )
    contract_window = Window.partitionBy("token_address")
    symbol_window = Window.partitionBy("symbol")
    return (
        metadata_stats.withColumn(
            "is_current", F.col("recency") == F.max("recency").over(contract_window)
        )
        .withColumn(
            "contract_number",
            F.dense_rank().over(symbol_window.orderBy("token_address")),
        )
        .withColumn(
            "symbol_contracts",
            F.max("contract_number").over(symbol_window).cast("bigint"),
        )
        .drop("recency", "contract_number")
    )
