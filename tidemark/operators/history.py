"""Query stored snapshots by wallet, token and time range."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.newest import RECENCY_ORDER
from tidemark.distributed.ordering import (
    PLACE,
    ROW_BITS,
    SLICE,
    Order,
    with_running_aggregates,
    sliced,
    spans,
)
from tidemark.functions.periods import HOUR, to_utc, period_start, utc_date
from tidemark.sources.indexed import matches_token, matches_wallet
from tidemark.sources.schemas import BALANCE_COLUMNS, PUBLIC_COLUMNS
from tidemark.sources.tables import DATE

# Up to this limit, per-partition top-k rows are merged in one task; above it, sort across tasks.
TOP_K_LIMIT = 10_000


def newest_first() -> Order:
    """Return the sort order for snapshots from newest to oldest."""
    return [F.desc(name) for name in RECENCY_ORDER]


def filter_balances(
    snapshots: DataFrame,
    wallet: str | None = None,
    symbol: str | None = None,
    token_address: str | None = None,
) -> DataFrame:
    """Filter snapshots by wallet, symbol and token address, ignoring unset or empty filters.

    Addresses are case-insensitive; the symbol must match exactly. When reading from a store, both
    address filters enable data skipping.
    """
    if wallet:
        snapshots = snapshots.filter(matches_wallet(snapshots, wallet))
    if symbol:
        snapshots = snapshots.filter(F.col("symbol") == symbol)
    if token_address:
        snapshots = snapshots.filter(matches_token(snapshots, token_address))
    return snapshots


def filter_time_range(
    snapshots: DataFrame,
    start: datetime | int | None = None,
    end: datetime | int | None = None,
) -> DataFrame:
    """Keep snapshots from ``start`` (inclusive) to ``end`` (exclusive).

    Bounds are datetimes or epoch microseconds. When reading from a store, they are also applied to
    the date partition column to enable partition pruning.
    """
    has_date_partition = DATE in snapshots.columns
    if start is not None:
        snapshots = snapshots.filter(F.col("queried_at") >= _timestamp_literal(start))
        if has_date_partition:
            snapshots = snapshots.filter(
                F.col(DATE) >= utc_date(_timestamp_literal(start))
            )
    if end is not None:
        snapshots = snapshots.filter(F.col("queried_at") < _timestamp_literal(end))
        if has_date_partition:
            snapshots = snapshots.filter(
                F.col(DATE) <= utc_date(_timestamp_literal(end))
            )
    return snapshots


def sort_if_single_wallet(
    result: DataFrame, wallet: str | None, *order: Column | str
) -> DataFrame:
    """Sort single-wallet results for display; leave all-wallet results unsorted."""
    return result.orderBy(*order) if wallet else result


def filter_recent(
    snapshots: DataFrame, lookback: timedelta, now: datetime
) -> DataFrame:
    """Keep snapshots from ``now - lookback`` onward, including any timestamped after ``now``."""
    return filter_time_range(snapshots, start=to_utc(now) - lookback)


def balance_history(
    snapshots: DataFrame,
    wallet: str | None = None,
    symbol: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest ``limit`` snapshots matching the filters, with a 1-based ``ordinal``."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    matches = filter_balances(snapshots, wallet, symbol).select(*PUBLIC_COLUMNS)
    if limit <= TOP_K_LIMIT:
        row = F.struct(*RECENCY_ORDER, *matches.drop(*RECENCY_ORDER).columns)
        sorted_rows = F.sort_array(F.collect_list(row), asc=False)
        ranked = (
            matches.orderBy(*newest_first())
            .limit(limit)
            .select(F.posexplode(sorted_rows).alias("place", "row"))
            .select((F.col("place") + 1).alias("ordinal"), "row.*")
        )
    else:
        ranked = _with_global_ordinal(
            filter_time_range(matches, start=_find_cutoff_hour(matches, limit))
        )
    return ranked.filter(F.col("ordinal") <= limit).select(
        F.col("ordinal").cast("int"), *PUBLIC_COLUMNS
    )


def recent_balances(snapshots: DataFrame, now: datetime, hours: int = 1) -> DataFrame:
    """Return all snapshots from the last ``hours`` hours, newest first."""
    recent = filter_recent(snapshots, timedelta(hours=hours), now)
    return recent.select("id", "queried_at", "wallet", "symbol", "balance").orderBy(
        *newest_first()
    )


def wallet_rows(
    snapshots: DataFrame,
    wallet: str,
    token_address: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return a wallet's stored snapshots, unsorted, optionally filtered by token and time range."""
    wallet_snapshots = filter_time_range(
        snapshots.filter(matches_wallet(snapshots, wallet)), start, end
    )
    if token_address is not None:
        wallet_snapshots = wallet_snapshots.filter(
            matches_token(snapshots, token_address)
        )
    return wallet_snapshots.select(*BALANCE_COLUMNS)


def wallet_history(
    snapshots: DataFrame,
    wallet: str,
    token_address: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return ``wallet_rows`` sorted newest first."""
    return wallet_rows(snapshots, wallet, token_address, start, end).orderBy(
        *newest_first()
    )


def latest_token_balance(
    snapshots: DataFrame, wallet: str, token_address: str
) -> DataFrame:
    """Return the latest snapshot for a wallet and token."""
    series = filter_balances(snapshots, wallet, token_address=token_address)
    return (
        series.orderBy(*newest_first())
        .limit(1)
        .select("queried_at", "balance", "symbol")
    )


def token_history(
    snapshots: DataFrame, wallet: str, token_address: str, now: datetime, days: int = 7
) -> DataFrame:
    """Return the snapshots for a wallet and token from the last ``days`` days, newest first."""
    series = filter_balances(snapshots, wallet, token_address=token_address)
    recent = filter_recent(series, timedelta(days=days), now)
    return recent.orderBy(*newest_first()).select("queried_at", "balance", "symbol")


def wallet_snapshot(
    snapshots: DataFrame, wallet: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a wallet's snapshots in ``[start, end)``, sorted by symbol and then time."""
    wallet_snapshots = filter_time_range(filter_balances(snapshots, wallet), start, end)
    return wallet_snapshots.orderBy("symbol", *RECENCY_ORDER).select(
        "symbol", "balance", "queried_at"
    )


def _timestamp_literal(bound: datetime | int) -> Column:
    return (
        F.timestamp_micros(F.lit(bound))
        if isinstance(bound, int)
        else F.lit(to_utc(bound))
    )


def _find_cutoff_hour(matches: DataFrame, limit: int) -> int | None:
    """Find the latest hour boundary with at least ``limit`` matches at or after it.

    Return it in epoch microseconds, or ``None`` if there are too few matches.
    """
    hour = F.unix_micros(period_start(F.col("queried_at"), HOUR)).alias("hour")
    hourly_counts = matches.groupBy(hour).count()
    running_counts = with_running_aggregates(
        hourly_counts, [], [F.desc("hour")], F.sum, matches=F.col("count")
    )
    return (
        running_counts.filter(F.col("matches") >= limit).agg(F.max("hour")).first()[0]
    )


def _with_global_ordinal(matches: DataFrame) -> DataFrame:
    """Add a global row number, ``ordinal``, using a distributed newest-first sort."""
    sorted_slices = sliced(matches, [], newest_first())
    slice_offsets = spans(sorted_slices, []).select(
        F.shiftright("first_place", ROW_BITS).cast("int").alias(SLICE),
        (F.col("rows_before") - F.col("first_place") + 1).alias("shift"),
    )
    with_offsets = LookupJoin(slice_offsets, [SLICE]).join(
        sorted_slices, spread_by=PLACE
    )
    return with_offsets.withColumn("ordinal", F.col(PLACE) + F.col("shift"))
