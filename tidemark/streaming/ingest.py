"""Streaming ingestion of contract replies into stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import cached
from tidemark.distributed.joins import LookupJoin
from tidemark.functions.addresses import canonical_address
from tidemark.jobs import ingest
from tidemark.jobs.runs import RunLog
from tidemark.operators.closes import BY_TOKEN
from tidemark.operators.feed import run_log
from tidemark.operators.polls import (
    POLL,
    assemble_snapshots,
    best_replies,
    merge_replies,
)
from tidemark.operators.watchlist import Watchlist
from tidemark.sources import schemas
from tidemark.sources.store import BalanceStore
from tidemark.streaming.base import StreamJob, merge_once

REPLY_TYPE_TEMPLATE = "struct<attempt int, call_id bigint, value {}>"
REPLIES_SCHEMA = (
    f"{schemas.POLL}, raw_balance {REPLY_TYPE_TEMPLATE.format('string')}, "
    f"decimals {REPLY_TYPE_TEMPLATE.format('smallint')}, symbol {REPLY_TYPE_TEMPLATE.format('string')}"
)
PAIR_COUNTS = ("attempted_pairs", "failed_pairs")


class IngestionJob(StreamJob):
    """Maintains the balance store at ``folder``, its lost-polls table and its run log.

    A poll's attempts may be split across batches, late or duplicated. The job persists each poll's
    best replies so far and stores a snapshot as soon as they are sufficient. If a later reply
    changes the result, such as actual decimals replacing the fallback, the existing snapshot is
    updated rather than duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str, watchlist: Watchlist) -> None:
        super().__init__(spark, folder)
        self.watchlist = watchlist
        self.store = BalanceStore(spark, folder)
        self.lost_polls = ingest.lost_polls_table(spark, folder)
        self.runs = RunLog(spark, f"{folder}/runs")
        self.replies = self.table("replies", REPLIES_SCHEMA, dated_by="run_at")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*POLL, "call_id", "method", "attempt", "result_hex", "error")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(self._earlier_replies(batch_df)) as existing,
            cached(self._best_replies(batch_df, existing)) as replies,
            cached(assemble_snapshots(replies, self.watchlist)) as polls,
        ):
            ingest.note_lost_polls(polls, self.lost_polls)
            self._store_changes(polls)
            self._record_runs(existing, replies, batch_id)
            # Upsert last, so a batch retried after a partial failure reads the same prior replies.
            self.replies.upsert(replies, POLL)

    def result(self) -> DataFrame:
        return self.store.read().select(*schemas.BUCKETED_COLUMNS)

    def _earlier_replies(self, calls: DataFrame) -> DataFrame:
        """Return the stored replies that match ``calls`` on run, wallet and token."""
        if not self.replies.exists:
            return self.replies.read()
        join_key = F.xxhash64(
            "run_at", *(canonical_address(F.col(name)) for name in BY_TOKEN)
        )
        lookup = LookupJoin(calls.select(join_key.alias("pair")).distinct(), ["pair"])
        stored = self.replies.read(self.replies.dates_of(calls)).withColumn(
            "pair", join_key
        )
        return lookup.join(stored, spread_by="queried_at", how="left_semi").drop("pair")

    def _best_replies(self, calls: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the best replies for the polls in ``calls`` across this and earlier batches."""
        incoming = best_replies(calls)
        if not self.replies.exists:
            return incoming
        return merge_replies(
            existing.join(incoming, list(POLL), "left_semi").unionByName(incoming)
        )

    def _store_changes(self, polls: DataFrame) -> None:
        """Upsert new and changed snapshots and delete those of lost polls.

        Unchanged snapshots keep their ids.
        """
        compare_columns = list(
            dict.fromkeys((*ingest.POLL_IDENTITY, *schemas.SNAPSHOT_FIELDS))
        )
        changed = self.store.unseen(ingest.complete_polls(polls), compare_columns)
        lost_polls = polls.filter(F.col("reason").isNotNull()).withColumns(
            ingest.poll_origin()
        )
        affected = changed.unionByName(lost_polls.select(*changed.columns))
        self.store.upsert(changed, ingest.POLL_IDENTITY, scope=affected)

    def _record_runs(
        self, existing: DataFrame, replies: DataFrame, batch_id: int
    ) -> None:
        """Retract the previous run log counts of the batch's pairs and add their current counts."""
        is_ok = F.col("raw_balance").isNotNull() & F.col("symbol").isNotNull()
        before, after = (
            run_log(polls.withColumn("ok", is_ok), self.watchlist)
            for polls in (existing, existing.unionByName(replies))
        )
        retractions = before.withColumns({name: -F.col(name) for name in PAIR_COUNTS})
        merge_once(self.runs, after.unionByName(retractions), self._add_runs, batch_id)

    def _add_runs(self, partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("run_at").agg(
            F.max("last_run_at").alias("last_run_at"),
            (F.sum("attempted_pairs") == self.watchlist.target_count).alias(
                "succeeded"
            ),
            *(F.sum(name).alias(name) for name in PAIR_COUNTS),
        )
