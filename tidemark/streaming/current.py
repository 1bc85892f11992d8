"""Streaming views of the latest snapshots. Each batch updates only the series it contains."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.newest import RECENCY_ORDER, newest
from tidemark.functions.exact import Parts
from tidemark.operators.closes import BY_SYMBOL, BY_TOKEN
from tidemark.streaming.base import LAST_BATCH_KEY, is_batch_applied, merge_once
from tidemark.streaming.state import SIGN_COLUMN, StatefulJob, stream_state_changes

# Maps each distinct-count metric on the dashboard to the column it counts.
DISTINCT_COUNTS = {"wallet_count": "wallet", "token_count": "symbol"}


class LatestBalances(StatefulJob):
    """Maintains the latest balance per wallet and symbol, ignoring older late-arriving rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.balances = self.keyed_table(
            "balances",
            "wallet string, symbol string, token_address string, balance decimal(37,18), "
            "queried_at timestamp, id bigint",
            BY_SYMBOL,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*self.balances.schema.names)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return newest(batch_df, BY_SYMBOL, ("token_address", "balance", *RECENCY_ORDER))

    def track(self, df: DataFrame) -> DataFrame:
        return self.reduce(df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.balances.put(batch_df)

    def result(self) -> DataFrame:
        return self.balances.read().drop("id")


class Holding(NamedTuple):
    """A wallet's snapshot of one token. Sorts by token, then from oldest to newest."""

    token_address: str
    queried_at: int
    id: int
    balance: Decimal


class TokenHoldings(StatefulJob):
    """Maintains per-token totals over each wallet's latest snapshot.

    The state stores each wallet's holdings. On a change, the old holdings are retracted from the
    totals and the new ones added, so a batch reads only one stored row per token.
    """

    combines = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = self.table(
            "totals",
            "token_address string, wallets bigint, holders bigint, total_balance decimal(38,18), "
            "last_update timestamp, whole decimal(38,0), fraction decimal(38,18)",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("wallet", *Holding._fields)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return newest(batch_df, BY_TOKEN, ("balance", *RECENCY_ORDER))

    def track(self, df: DataFrame) -> DataFrame:
        return stream_state_changes(df, ["wallet"], Holding, _get_latest_holdings)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = checkpoint(_merge_token_totals(_compute_holding_deltas(batch_df)))
        merge_once(self.totals, deltas, _merge_token_totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop(*Parts._fields)


class Dashboard(StatefulJob):
    """Maintains exact dashboard counts, incremented by each batch's new wallets and symbols.

    The state has one row per wallet and one per symbol, recording the first and last batch it
    appeared in, plus one global row for the whole stream.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.summary = self.table(
            "summary",
            "wallet_count bigint, token_count bigint, records bigint, last_query timestamp",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(
            *BY_SYMBOL, "queried_at", F.lit(1).cast("bigint").alias("records")
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*BY_SYMBOL).agg(
            F.max("queried_at").alias("queried_at"), F.sum("records").alias("records")
        )

    def track(self, df: DataFrame) -> DataFrame:
        unpivoted = df.withColumn("all", F.lit("")).unpivot(
            ["queried_at", "records"], ["all", *BY_SYMBOL], "kind", "name"
        )
        # In a streaming query this is the batch's planning time, which is stable across replays.
        timestamped = unpivoted.withColumn("batch", F.current_timestamp())
        return timestamped.groupBy("kind", "name").agg(
            (F.min("batch") == F.max("batch")).alias("is_new"),
            F.sum("records").alias("records"),
            F.max("queried_at").alias("last_query"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            F.count_if(F.col("is_new") & (F.col("kind") == kind))
            + self.summary.notes.get(name, 0)
            for name, kind in DISTINCT_COUNTS.items()
        )
        # The global row holds the maximum values and is updated by every non-empty batch.
        summary = batch_df.agg(*counts, F.max("records"), F.max("last_query"))
        row = summary.toDF(*self.summary.schema.names).toArrow()
        if row["records"][0].is_valid and not is_batch_applied(self.summary, batch_id):
            metadata = {name: row[name][0].as_py() for name in DISTINCT_COUNTS}
            self.summary.replace(
                self.spark.createDataFrame(row),
                **metadata,
                **{LAST_BATCH_KEY: batch_id},
            )

    def result(self) -> DataFrame:
        count_columns = (*DISTINCT_COUNTS, "records")
        counts = (
            F.coalesce(F.max(name), F.lit(0)).alias(name) for name in count_columns
        )
        return self.summary.read().agg(*counts, F.max("last_query").alias("last_query"))


def _get_latest_holdings(holdings: list[Holding]) -> list[Holding]:
    return list(
        {holding.token_address: holding for holding in sorted(holdings)}.values()
    )


def _compute_holding_deltas(changes: DataFrame) -> DataFrame:
    """Return each holding's signed contribution to its token's totals."""
    parts = Parts.of(F.col("balance"))._asdict()
    sign = F.col(SIGN_COLUMN)
    return changes.select(
        "token_address",
        sign.alias("wallets"),
        ((F.col("balance") > 0).cast("int") * sign).alias("holders"),
        F.col("queried_at").alias("last_update"),
        *(
            F.when(sign > 0, part).otherwise(-part).alias(name)
            for name, part in parts.items()
        ),
    )


def _merge_token_totals(totals: DataFrame) -> DataFrame:
    parts = Parts(*map(F.col, Parts._fields)).summed()
    return totals.groupBy("token_address").agg(
        F.sum("wallets").alias("wallets"),
        F.sum("holders").alias("holders"),
        parts.to_amount().alias("total_balance"),
        F.max("last_update").alias("last_update"),
        *(part.alias(name) for name, part in parts._asdict().items()),
    )
