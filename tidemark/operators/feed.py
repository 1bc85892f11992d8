"""Completeness and freshness audits of the polling feed, by run, target and schedule slot."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.ordering import with_running_aggregates
from tidemark.functions.periods import (
    WEEK,
    to_utc,
    to_micros,
    period_start,
    shift_timestamp,
)
from tidemark.operators.closes import BY_TOKEN
from tidemark.operators.health import feed_status
from tidemark.operators.watchlist import Watchlist, with_canonical_addresses
from tidemark.schedule import GRACE_PERIOD, MAX_SLOT_DURATION, Schedule, Slots

# Each target's filled slots are stored as a bitmap of 64-bit words.
WORD_SHIFT = 6
WORD_SLOTS = 2**WORD_SHIFT
ACTIVE_WINDOW = WEEK
RUN_SHARE = 0.1


def run_log(polls: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Summarize each run from the output of ``poll_successes``.

    A run succeeded if it attempted every target, regardless of the responses. ``failed_pairs``
    counts the attempted targets with no ``ok`` poll in that run.
    """
    pairs = (
        with_canonical_addresses(polls)
        .groupBy("run_at", *BY_TOKEN)
        .agg(F.max("queried_at").alias("queried_at"), F.bool_or("ok").alias("ok"))
    )
    attempted_count = F.count_if("is_target")
    return (
        watchlist.mark(pairs, spread_by="queried_at")
        .groupBy("run_at")
        .agg(
            F.max("queried_at").alias("last_run_at"),
            (attempted_count == watchlist.target_count).alias("succeeded"),
            attempted_count.alias("attempted_pairs"),
            F.count_if(F.col("is_target") & ~F.col("ok")).alias("failed_pairs"),
        )
    )


def feed_freshness(
    polls: DataFrame, watchlist: Watchlist, now: datetime, schedule: Schedule
) -> DataFrame:
    """Return each target's last poll and status from the output of ``poll_successes``."""
    last_poll_at = F.max("queried_at")
    last_success_at = F.max(F.when(F.col("ok"), F.col("queried_at")))
    last_poll_ok = F.when(
        last_poll_at.isNotNull(), last_success_at.eqNullSafe(last_poll_at)
    )
    status = feed_status(F.col("last_poll_at"), F.col("last_poll_ok"), now, schedule)
    targets = watchlist.targets().withColumn("is_target", F.lit(True))
    return (
        with_canonical_addresses(polls)
        .unionByName(targets, allowMissingColumns=True)
        .groupBy(*BY_TOKEN)
        .agg(
            F.max("is_target").alias("is_target"),
            last_poll_at.alias("last_poll_at"),
            last_poll_ok.alias("last_poll_ok"),
        )
        .filter("is_target")
        .select(*BY_TOKEN, "last_poll_at", "last_poll_ok", status.alias("status"))
    )


def missed_polls(
    snapshots: DataFrame,
    watchlist: Watchlist,
    schedule: Schedule,
    start: datetime,
    now: datetime,
) -> DataFrame:
    """Find the overdue slots since ``start`` in which a target has no snapshot.

    Each target is audited from its first snapshot. Filled slots are aggregated into a bitmap before
    the shuffle and missed slots are the unset bits, which avoids joining a calendar to the targets.
    """
    now = to_utc(now)
    overdue = Slots(schedule, start, now - GRACE_PERIOD)
    slots = Slots(schedule, start, now + MAX_SLOT_DURATION)
    slot, word = F.col("slot"), F.col("word")
    slot_masks = snapshots.withColumn(
        "slot", slots.number_at(F.col("queried_at"))
    ).select(
        *BY_TOKEN,
        slot,
        F.shiftright(slot, WORD_SHIFT).alias("word"),
        _slot_bitmask(slot).alias("filled")
    )
    # Pre-aggregate to avoid checking addresses on raw rows; merge again once they are normalized.
    normalized = with_canonical_addresses(_merge_bitmap_words(slot_masks))
    target_bitmaps = watchlist.mark(normalized, spread_by="wallet").filter("is_target")

    series_window = Window.partitionBy(*BY_TOKEN).orderBy("word")
    next_word_start = F.lead(word * WORD_SLOTS).over(series_window)
    is_filled = (F.shiftright(slot, WORD_SHIFT) == word) & (
        F.col("filled").bitwiseAND(_slot_bitmask(slot)) != 0
    )
    return (
        _merge_bitmap_words(target_bitmaps.repartition(*BY_TOKEN))
        .withColumn(
            "first",
            F.greatest(word * WORD_SLOTS, F.first(slot).over(series_window) + 1),
        )
        .withColumn("last", F.least(next_word_start, F.lit(overdue.count)) - 1)
        .filter(F.col("first") <= F.col("last"))
        .transform(_explode_slots)
        .filter(~is_filled)
        .select(*BY_TOKEN, overdue.start_of(slot).alias("slot_at"))
    )


def slot_coverage(
    snapshots: DataFrame,
    runs: DataFrame,
    schedule: Schedule,
    start: datetime,
    now: datetime,
) -> DataFrame:
    """Reconcile logged runs with stored snapshots for each overdue slot since ``start``.

    A wallet is active from its first snapshot until a week after its last. ``covered_share`` is the
    fraction of active wallets with a snapshot in the slot. Some wallets are also polled off
    schedule, so a slot counts as polled only if coverage is at least 10%. The ``verdict`` is:

    - ``ok``: a run succeeded and the slot was polled.
    - ``empty``: a run succeeded but the slot was not polled.
    - ``failed``: runs were logged but none succeeded.
    - ``unnoted``: no run was logged but the slot was polled.
    - ``skipped``: no run was logged and the slot was not polled.
    """
    now = to_utc(now)
    overdue = Slots(schedule, start, now - GRACE_PERIOD)
    slots = Slots(schedule, start, now + MAX_SLOT_DURATION)
    snapshot_counts = snapshots.groupBy(
        slots.number_at(F.col("queried_at")).alias("slot")
    ).agg(F.count("*").alias("records"), F.count_distinct("wallet").alias("wallets"))
    run_counts = runs.groupBy(slots.number_at(F.col("run_at")).alias("slot")).agg(
        F.count("*").alias("runs"), F.count_if("succeeded").alias("good_runs")
    )
    active_from_slot = F.greatest(slots.number_at(F.min("queried_at")), F.lit(0))
    inactive_from_slot = (
        slots.number_at(shift_timestamp(F.max("queried_at"), ACTIVE_WINDOW)) + 1
    )
    active_wallet_deltas = (
        snapshots.groupBy("wallet")
        .agg(
            F.posexplode(F.array(active_from_slot, inactive_from_slot)).alias(
                "leaves", "slot"
            )
        )
        .groupBy("slot")
        .agg(F.sum(1 - 2 * F.col("leaves")).alias("active_wallets"))
    )
    calendar = (
        snapshots.sparkSession.range(overdue.count)
        .select(
            F.col("id").alias("slot"), overdue.start_of(F.col("id")).alias("slot_at")
        )
        .join(run_counts, "slot", "left")
        .join(snapshot_counts, "slot", "left")
        .join(active_wallet_deltas, "slot", "left")
        .fillna(0)
    )
    was_polled = F.col("covered_share") >= RUN_SHARE
    verdict = (
        F.when(F.col("good_runs") > 0, F.when(was_polled, "ok").otherwise("empty"))
        .when(F.col("runs") > 0, "failed")
        .when(was_polled, "unnoted")
        .otherwise("skipped")
    )
    return (
        with_running_aggregates(
            calendar, [], ["slot"], F.sum, active_wallets=F.col("active_wallets")
        )
        .withColumn(
            "covered_share", F.col("wallets") / F.greatest("active_wallets", F.lit(1))
        )
        .withColumn("verdict", verdict)
        .drop("slot")
    )


def partial_sessions(snapshots: DataFrame, longest_pause: timedelta) -> DataFrame:
    """Pre-aggregate snapshots per wallet and ``longest_pause`` period for ``merge_sessions``.

    No gap within such a period can split a session, so a busy wallet reduces to a few rows.
    """
    period = period_start(F.col("queried_at"), longest_pause).alias("period")
    return (
        snapshots.groupBy("wallet", period)
        .agg(
            F.min("queried_at").alias("first_query"),
            F.max("queried_at").alias("last_query"),
            F.count("*").alias("records"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame, longest_pause: timedelta) -> DataFrame:
    """Merge each wallet's polling sessions that overlap or are at most ``longest_pause`` apart."""
    wallet_window = Window.partitionBy("wallet").orderBy("first_query", "last_query")
    max_previous_end = F.max("last_query").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_query") - F.unix_micros(max_previous_end)
    return (
        sessions.withColumn("after_pause", gap_micros > to_micros(longest_pause))
        .withColumn("session", F.count_if("after_pause").over(wallet_window))
        .groupBy("wallet", "session")
        .agg(
            F.min("first_query").alias("first_query"),
            F.max("last_query").alias("last_query"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )


def _slot_bitmask(slot: Column) -> Column:
    bit_index = slot.bitwiseAND(WORD_SLOTS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _merge_bitmap_words(slot_masks: DataFrame) -> DataFrame:
    return slot_masks.groupBy(*BY_TOKEN, "word").agg(
        F.bit_or("filled").alias("filled"), F.min("slot").alias("slot")
    )


def _explode_slots(spans: DataFrame) -> DataFrame:
    """Emit one row per ``slot`` from ``first`` to ``last``, in chunks to bound the array size."""
    chunk_start = F.col("piece")
    last_slot = F.col("last")
    return spans.withColumn(
        "piece", F.explode(F.sequence("first", "last", F.lit(WORD_SLOTS)))
    ).withColumn(
        "slot",
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + WORD_SLOTS - 1, last_slot))
        ),
    )
