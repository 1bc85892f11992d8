"""Batch evaluation of a table of analyst lookups.

Address matching is case-insensitive and ignores leading and trailing spaces in the lookup. A hot
wallet has both many lookups and many snapshots, so the two are never joined directly on wallet
alone, which would cause a many-to-many row explosion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.joins import LookupJoin, mark_candidates
from tidemark.distributed.newest import RECENCY_ORDER, newest
from tidemark.distributed.ordering import with_running_aggregates
from tidemark.distributed.questions import DistinctRequests
from tidemark.functions.addresses import normalise_address
from tidemark.functions.periods import DAY, day_bucket, shift_timestamp
from tidemark.operators.closes import BY_TOKEN
from tidemark.operators.history import filter_time_range, newest_first, filter_recent

MAX_TIMESTAMP_MICROS = 2**63 - 1
# Step between bin levels. A time bin is 2^level microseconds wide.
LEVEL_STEP = 6


def point_lookups(lookups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the snapshot as of each ``point`` lookup's ``to_at``, or the latest if it is null.

    Only the requested series are read, and they are downsampled before the shuffle: requested days
    keep full resolution, days in between keep their daily close, and the periods before and after
    keep one snapshot each. Bloom filters identify the requested series and days; false positives
    only retain a few extra snapshots. The as-of join then unions the lookups with the remaining
    snapshots and takes a running maximum in time order.
    """
    points = _filter_lookups_by_kind(lookups, "point", BY_TOKEN).withColumn(
        "day", day_bucket(F.col("to_at"))
    )
    normalized = _normalize_join_keys(snapshots.dropna(subset=list(BY_TOKEN)))
    day_bounds = {"first_day": F.min("day"), "last_day": F.max("day")}
    requested_series = (
        mark_candidates(
            normalized, points, BY_TOKEN, "is_wanted", spread_by="id", **day_bounds
        )
        .filter("is_wanted")
        .withColumn("day", day_bucket(F.col("queried_at")))
    )
    day = F.col("day")
    downsample_key = (
        F.when(F.col("is_asked"), F.col("queried_at"))
        .when(day < F.col("first_day"), shift_timestamp(F.col("first_day"), DAY, -1))
        .when(day < F.col("last_day"), day)
    )
    flagged = mark_candidates(
        requested_series, points, (*BY_TOKEN, "day"), "is_asked", spread_by="id"
    )
    candidates = newest(
        flagged.withColumn("stretch", downsample_key),
        (*BY_TOKEN, "symbol", "stretch"),
        (*RECENCY_ORDER, "balance"),
    ).withColumn("instant", F.unix_micros("queried_at"))

    as_of_micros = F.coalesce(F.unix_micros("to_at"), F.lit(MAX_TIMESTAMP_MICROS))
    probes = points.select(*BY_TOKEN, as_of_micros.alias("instant"), "lookup_id")
    timeline = candidates.drop("stretch").unionByName(probes, allowMissingColumns=True)
    order = ["instant", F.asc_nulls_first("lookup_id"), "id"]
    snapshot = F.when(
        F.col("id").isNotNull(), F.struct(*RECENCY_ORDER, "balance", "symbol")
    )
    return (
        with_running_aggregates(timeline, BY_TOKEN, order, F.max, found=snapshot)
        .filter(F.col("lookup_id").isNotNull() & F.col("found").isNotNull())
        .select("lookup_id", "found.queried_at", "found.balance", "found.symbol")
    )


def history_lookups(
    lookups: DataFrame, snapshots: DataFrame, now: datetime, days: int = 7
) -> DataFrame:
    """Return the last ``days`` of snapshots for each ``history`` lookup's series, newest first."""
    requests = DistinctRequests(
        _filter_lookups_by_kind(lookups, "history", BY_TOKEN), "lookup_id", BY_TOKEN
    )
    recent = _normalize_join_keys(filter_recent(snapshots, timedelta(days=days), now))
    matches = LookupJoin(requests.distinct, BY_TOKEN).join(recent, spread_by="id")
    results = requests.answer(_select_result_columns(matches), newest_first())
    return results.select("lookup_id", "ordinal", "queried_at", "balance", "symbol")


def range_lookups(lookups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each ``range`` lookup's wallet snapshots in ``[from_at, to_at)``, ordered by symbol.

    The range join is implemented as an equi-join on time bins. Each range uses the largest bin
    size that does not exceed its length, so it covers few bins and matches few out-of-range
    snapshots regardless of its duration.
    """
    keys = ("wallet", "from_at", "to_at")
    ranges = _filter_lookups_by_kind(lookups, "range", keys).filter(
        F.col("from_at") < F.col("to_at")
    )
    requests = DistinctRequests(ranges, "lookup_id", keys)

    start = F.unix_micros("from_at")
    end = F.unix_micros("to_at")
    level = (F.floor(F.log2(end - start) / LEVEL_STEP) * LEVEL_STEP).cast("int")
    binned_ranges = requests.distinct.withColumn("level", level).withColumn(
        "cell", F.explode(F.sequence(_time_bin(start), _time_bin(end - 1)))
    )
    # Replicate a snapshot only for levels where it falls within the bounds of its wallet's ranges.
    level_bounds = requests.distinct.groupBy("wallet", level.alias("level")).agg(
        F.min("from_at").alias("earliest"), F.max("to_at").alias("latest")
    )
    candidates = filter_time_range(
        snapshots, *requests.distinct.agg(F.min(start), F.max(end)).first()
    )
    binned_snapshots = (
        LookupJoin(level_bounds, ["wallet"])
        .join(_normalize_join_keys(candidates), spread_by="id")
        .filter(F.col("queried_at").between(F.col("earliest"), F.col("latest")))
        .withColumn("cell", _time_bin(F.unix_micros("queried_at")))
    )
    matches = (
        LookupJoin(binned_ranges, ["wallet", "level", "cell"])
        .join(binned_snapshots, spread_by="id")
        .filter(
            (F.col("queried_at") >= F.col("from_at"))
            & (F.col("queried_at") < F.col("to_at"))
        )
    )
    results = requests.answer(
        _select_result_columns(matches), ["symbol", *RECENCY_ORDER]
    )
    return results.select("lookup_id", "ordinal", "symbol", "balance", "queried_at")


def _filter_lookups_by_kind(
    lookups: DataFrame, kind: str, required_columns: tuple[str, ...]
) -> DataFrame:
    valid_lookups = lookups.filter(F.col("kind") == kind).dropna(
        subset=list(required_columns)
    )
    return valid_lookups.withColumns(
        {name: normalise_address(F.col(name)) for name in BY_TOKEN}
    )


def _normalize_join_keys(snapshots: DataFrame) -> DataFrame:
    addresses = (F.lower(name).alias(name) for name in BY_TOKEN)
    return snapshots.select(*addresses, *RECENCY_ORDER, "balance", "symbol")


def _select_result_columns(matches: DataFrame) -> DataFrame:
    return matches.select("question", *RECENCY_ORDER, "balance", "symbol")


def _time_bin(epoch_micros: Column) -> Column:
    return F.call_function("shiftright", epoch_micros, F.col("level"))
