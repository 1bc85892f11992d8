"""Batch validation and processing of read requests."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.questions import DistinctRequests
from tidemark.functions.periods import WEEK, shift_timestamp, week_bucket
from tidemark.operators import reports
from tidemark.operators.closes import BY_SYMBOL, bucket_age, daily_and_weekly_closes
from tidemark.operators.history import filter_time_range, newest_first
from tidemark.sources.schemas import PUBLIC_COLUMNS

OK, BAD_REQUEST, NOT_FOUND = 200, 400, 404
FILTERS = ("wallet_filter", "symbol_filter")
ANY = ""
RESPONSE_ROW_COLUMNS = ("request_id", "ordinal", "route")


class SizeParam(NamedTuple):
    """A route's size parameter, read from the request column ``<name>_text``."""

    name: str
    allowed: range
    default: int


class Route(NamedTuple):
    """The parameters that a route accepts."""

    needs_wallet: bool
    size: SizeParam | None = None


ROUTES = {
    "dashboard": Route(False),
    "wallets": Route(False),
    "balances": Route(False, SizeParam("limit", range(1, 2**63), 100)),
    "balances/latest": Route(True),
    "balances/daily": Route(True),
    "balances/weekly": Route(True),
    "report/daily": Route(
        True, SizeParam("days", reports.ALLOWED_DAYS, reports.DEFAULT_DAYS)
    ),
    "report/weekly": Route(
        True, SizeParam("weeks", reports.ALLOWED_WEEKS, reports.DEFAULT_REPORT_WEEKS)
    ),
    "yield/daily": Route(
        True, SizeParam("days", reports.ALLOWED_DAYS, reports.DEFAULT_DAYS)
    ),
    "yield/weekly": Route(
        True, SizeParam("weeks", reports.ALLOWED_WEEKS, reports.DEFAULT_YIELD_WEEKS)
    ),
}


def bind_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, adding its ``status``, first ``problem`` and ``bound_size``.

    Values are not trimmed. A missing size falls back to the route's default.
    """
    first_problem = (
        F.when(~F.col("route").isin(list(ROUTES)), "route")
        .when(_is_wallet_missing(ROUTES), "wallet")
        .when(
            F.col("bound_size").isNull(),
            _size_value_by_route(ROUTES, lambda size: F.lit(size.name)),
        )
    )
    problem = F.col("problem")
    status = (
        F.when(problem.isNull(), OK)
        .when(problem == "route", NOT_FOUND)
        .otherwise(BAD_REQUEST)
    )
    return (
        requests.withColumn("bound_size", _size_value_by_route(ROUTES, _parse_size))
        .withColumn("problem", first_problem)
        .withColumn("bound_size", F.when(problem.isNull(), F.col("bound_size")))
        .withColumn("status", status)
    )


def answer_history_requests(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshots matching the filters of each valid ``balances`` request.

    The first pass counts matches per week to find the lookback needed for each filter's largest
    limit, so the second pass sorts at most one extra week of matches. The second pass reads only
    the requested wallets or, for requests without a wallet filter, only the most recent weeks.
    """
    valid_requests = _valid_requests(requests, "balances").withColumns(
        {
            "wallet_filter": F.lower(_param_or_empty("wallet")),
            "symbol_filter": _param_or_empty("symbol"),
        }
    )
    distinct_requests = DistinctRequests(
        valid_requests, "request_id", FILTERS, limit=F.col("bound_size")
    )
    cutoffs = checkpoint(_find_first_required_weeks(distinct_requests, snapshots))

    is_wallet_wildcard = F.col("wallet_filter") == ANY
    first_week = F.col("first_week")
    bounds = cutoffs.groupBy(is_wallet_wildcard).agg(F.unix_micros(F.min(first_week)))
    matches = _join_matching_snapshots(snapshots.limit(0), cutoffs, ["symbol_filter"])
    for any_wallet, start in bounds.collect():
        candidates = filter_time_range(snapshots, start)
        group_cutoffs = cutoffs.filter(is_wallet_wildcard == any_wallet)
        if any_wallet:
            matches = matches.union(
                _join_matching_snapshots(candidates, group_cutoffs, ["symbol_filter"])
            )
        else:
            matches = matches.union(
                _join_matching_snapshots(
                    _of_asked_wallets(candidates, group_cutoffs), group_cutoffs, FILTERS
                )
            )
    return distinct_requests.answer(matches, newest_first())


def answer_balance_requests(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the wallet's latest, daily or weekly balances for each valid request.

    ``bucket`` is the start of a close's day or week, and is null for a latest balance. ``ordinal``
    is the row number within a response, ordered by bucket descending and then by symbol.
    """
    symbol_window = Window.partitionBy(*BY_SYMBOL).orderBy("day")
    routes = {
        "balances/latest": (F.col("is_latest"), F.lit(None).cast("timestamp")),
        "balances/daily": (F.lit(True), F.col("day")),
        "balances/weekly": (F.col("close_week"), F.col("week")),
    }
    route_structs = (
        F.struct(
            F.lit(route).alias("route"), is_used.alias("used"), bucket.alias("bucket")
        )
        for route, (is_used, bucket) in routes.items()
    )
    valid_requests = _valid_wallet_requests(requests, *routes)
    columns = ("token_address", "decimals", "balance", "queried_at")
    results = (
        daily_and_weekly_closes(
            _filter_requested_wallets(snapshots, valid_requests), columns
        )
        .withColumn("is_latest", F.lead("day").over(symbol_window).isNull())
        .select(*BY_SYMBOL, F.inline(F.array(*route_structs)), *columns)
        .filter("used")
        .withColumn(
            "ordinal", _ordinal(F.desc("bucket"), "symbol", within=["wallet", "route"])
        )
    )
    responses = LookupJoin(checkpoint(results), ("wallet", "route")).join(
        valid_requests, "request_id"
    )
    return responses.select(
        *RESPONSE_ROW_COLUMNS,
        "bucket",
        "wallet",
        "token_address",
        "symbol",
        *columns[1:],
    )


def answer_report_requests(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the wallet's report over the requested periods for each valid ``report`` request.

    ``bucket`` is the day or the start of the compared weeks; ``week_end`` and ``daily_avg_change``
    are null in daily rows. ``ordinal`` numbers a response's rows by symbol, then bucket descending.

    Both routes share one pass over the history. Each distinct request is computed once, with its
    composite key substituted into the ``wallet`` column so that it is grouped separately.
    """
    keys = ("route", "bound_size", "wallet")
    request_key = F.concat_ws("/", *keys)
    route = F.col("route")
    valid_requests = _valid_wallet_requests(requests, "report/daily", "report/weekly")
    closes_in_range = checkpoint(
        _get_closes_with_age(
            _filter_requested_wallets(snapshots, valid_requests), "report"
        )
        .join(valid_requests.select(*keys).distinct(), ["wallet", "route"])
        .filter(F.col("age") <= F.col("bound_size"))
        .select(
            request_key.alias("wallet"),
            "route",
            "symbol",
            "token_address",
            "bucket",
            "balance",
        )
    )
    daily = reports.compare_daily_closes(
        closes_in_range.filter(route == "report/daily")
    )
    weekly = reports.compare_weekly_closes(
        closes_in_range.filter(route == "report/weekly")
    )
    report_rows = weekly.withColumnRenamed("week_start", "bucket").unionByName(
        daily.withColumnRenamed("day", "bucket"), allowMissingColumns=True
    )
    results = report_rows.withColumn(
        "ordinal", _ordinal("symbol", F.desc("bucket"), within=["wallet"])
    )
    keyed_requests = valid_requests.select(
        "request_id", "route", request_key.alias("wallet")
    )
    responses = LookupJoin(checkpoint(results), ["wallet"]).join(
        keyed_requests, spread_by="request_id"
    )
    return responses.select(*RESPONSE_ROW_COLUMNS, *report_rows.drop("wallet").columns)


def answer_daily_report_requests(
    requests: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """The answers to the ``report/daily`` requests alone, in the layout of the daily report."""
    responses = answer_report_requests(
        requests.filter(F.col("route") == "report/daily"), snapshots
    )
    unused_columns = ("ordinal", "route", "week_end", "daily_avg_change")
    return responses.drop(*unused_columns).withColumnRenamed("bucket", "day")


def answer_weekly_report_requests(
    requests: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """The answers to the ``report/weekly`` requests alone, in the layout of the weekly report."""
    responses = answer_report_requests(
        requests.filter(F.col("route") == "report/weekly"), snapshots
    )
    return responses.drop("ordinal", "route").withColumnRenamed("bucket", "week_start")


def answer_yield_requests(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the wallet's yields over the requested periods for each valid ``yield`` request."""
    keys = ("wallet", "route", "bound_size")
    valid_requests = _valid_wallet_requests(requests, "yield/daily", "yield/weekly")
    size = F.col("bound_size")
    # A wallet has at most one distinct request per allowed size, so this join has no hot key.
    results = (
        _compute_yields_to_latest_close(
            _filter_requested_wallets(snapshots, valid_requests)
        )
        .join(valid_requests.select(*keys).distinct(), ["wallet", "route"])
        .filter(
            (F.col("age") <= size)
            & (F.col("next_age").isNull() | (size < F.col("next_age")))
        )
        .drop("age", "next_age")
    )
    return (
        LookupJoin(checkpoint(results), keys)
        .join(valid_requests, spread_by="request_id")
        .drop(*keys)
        .select(
            "*", *reports.change_columns(F.col("end_balance"), F.col("start_balance"))
        )
    )


def _param_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(ANY))


def _parse_size(size: SizeParam) -> Column:
    text = _param_or_empty(f"{size.name}_text")
    number = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
    is_allowed = number.between(size.allowed[0], size.allowed[-1])
    return F.when(text == "", size.default).when(is_allowed, number)


def _size_value_by_route(
    routes: Collection[str], value_fn: Callable[[SizeParam], Column]
) -> Column:
    """Apply ``value_fn`` to the size parameter of the request's route; null if it has none."""
    sized_routes = (name for name in routes if ROUTES[name].size)
    return F.coalesce(
        *(
            F.when(F.col("route") == name, value_fn(ROUTES[name].size))
            for name in sized_routes
        )
    )


def _is_wallet_missing(routes: Collection[str]) -> Column:
    needs_wallet = F.col("route").isin(
        [name for name in routes if ROUTES[name].needs_wallet]
    )
    return needs_wallet & (_param_or_empty("wallet") == ANY)


def _valid_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the valid requests for ``routes``, adding ``bound_size`` if the routes take a size."""
    route_requests = requests.filter(
        F.col("route").isin(*routes) & ~_is_wallet_missing(routes)
    )
    if not any(ROUTES[name].size for name in routes):
        return route_requests
    return route_requests.withColumn(
        "bound_size", _size_value_by_route(routes, _parse_size)
    ).dropna(subset="bound_size")


def _valid_wallet_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Return ``_valid_requests`` with wallets lowercased as stored and other raw parameters dropped."""
    valid_requests = _valid_requests(requests, *routes).withColumn(
        "wallet", F.lower("wallet")
    )
    return valid_requests.drop(*{*requests.columns} - {"request_id", "route", "wallet"})


def _filter_requested_wallets(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    wallet_lookup = LookupJoin(requests.select("wallet").distinct(), ["wallet"])
    return wallet_lookup.join(snapshots, spread_by="id", how="left_semi")


def _ordinal(*order_by: Column | str, within: Sequence[str]) -> Column:
    """Return the row number within a response, which has at most one row per symbol and day."""
    return (
        F.row_number()
        .over(Window.partitionBy(*within).orderBy(*order_by))
        .cast("bigint")
    )


def _get_closes_with_age(snapshots: DataFrame, route_prefix: str) -> DataFrame:
    """Return closes for the prefix's daily and weekly ``route``, with ``bucket`` and ``age``."""

    def build_close_struct(route: str, bucket: str, is_close: Column) -> Column:
        age = F.when(is_close, F.col(f"{bucket}_age")).alias("age")
        return F.struct(F.lit(route).alias("route"), F.col(bucket).alias("bucket"), age)

    grains = F.array(
        build_close_struct(f"{route_prefix}/daily", "day", F.lit(True)),
        build_close_struct(f"{route_prefix}/weekly", "week", F.col("close_week")),
    )
    return (
        daily_and_weekly_closes(snapshots, ["token_address", "balance"])
        .withColumns({"day_age": bucket_age("day"), "week_age": bucket_age("week")})
        .select("wallet", "symbol", "token_address", "balance", F.inline(grains))
        .filter(F.col("age") <= reports.ALLOWED_DAYS[-1])
    )


def _of_asked_wallets(snapshots: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each requested wallet's snapshots since its earliest cutoff, with ``wallet_filter``."""
    wallet_cutoffs = cutoffs.groupBy("wallet_filter").agg(
        F.min("first_week").alias("earliest")
    )
    keyed_snapshots = snapshots.withColumn("wallet_filter", F.col("wallet"))
    joined = LookupJoin(wallet_cutoffs, ["wallet_filter"]).join(
        keyed_snapshots, spread_by="id"
    )
    return joined.filter(F.col("queried_at") >= F.col("earliest"))


def _join_matching_snapshots(
    snapshots: DataFrame, cutoffs: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    matches = LookupJoin(cutoffs, join_keys).join(
        _explode_filter_combinations(snapshots, "symbol"), spread_by="id"
    )
    matches_in_range = matches.filter(F.col("queried_at") >= F.col("first_week"))
    return matches_in_range.select("question", *PUBLIC_COLUMNS)


def _find_first_required_weeks(
    distinct_requests: DistinctRequests, snapshots: DataFrame
) -> DataFrame:
    """Return each distinct request that has matches, with the ``first_week`` its response needs."""
    week = week_bucket(F.col("queried_at")).alias("week")
    weekly_counts = _explode_filter_combinations(
        snapshots.groupBy(*BY_SYMBOL, week).count(), *BY_SYMBOL
    )
    latest_first_window = Window.partitionBy("question").orderBy(F.desc("week"))
    return (
        LookupJoin(distinct_requests.distinct, FILTERS)
        .join(weekly_counts, spread_by="wallet")
        .groupBy("question", "wanted", "week")
        .agg(F.sum("count").alias("matches"))
        .withColumn(
            "newer_matches",
            F.sum("matches").over(latest_first_window) - F.col("matches"),
        )
        .filter(F.col("newer_matches") < F.col("wanted"))
        .groupBy("question")
        .agg(F.min("week").alias("first_week"))
        .join(distinct_requests.distinct, "question")
    )


def _explode_filter_combinations(snapshots: DataFrame, *column_names: str) -> DataFrame:
    """Explode each row into the filters it matches per column: its exact value and the wildcard."""
    for name in column_names:
        is_exact_match = F.col("by_value")
        snapshots = (
            snapshots.withColumn("by_value", F.explode(F.lit([True, False])))
            .filter(~is_exact_match | (F.col(name) != ANY))
            .withColumn(
                f"{name}_filter", F.when(is_exact_match, F.col(name)).otherwise(ANY)
            )
            .drop("by_value")
        )
    return snapshots


def _compute_yields_to_latest_close(snapshots: DataFrame) -> DataFrame:
    """Compute the yield from each close to its symbol's latest close, for both yield routes.

    A row applies to requests with ``age <= size < next_age``, where ``next_age`` is the age of the
    symbol's next older close.
    """
    latest_first_window = Window.partitionBy("wallet", "symbol", "route").orderBy("age")
    newest_bucket = F.col("newest_bucket")
    is_weekly = F.col("route") == "yield/weekly"
    return (
        _get_closes_with_age(snapshots, "yield")
        .withColumnRenamed("bucket", "from_date")
        .withColumns(
            {
                "next_age": F.lead("age").over(latest_first_window),
                "newest_bucket": F.first("from_date").over(latest_first_window),
                "token_address": F.first("token_address").over(latest_first_window),
                "end_balance": F.first("balance").over(latest_first_window),
            }
        )
        .filter(F.col("from_date") < newest_bucket)
        .select(
            "wallet",
            "route",
            "age",
            "next_age",
            "symbol",
            "token_address",
            "from_date",
            shift_timestamp(newest_bucket, WEEK, is_weekly.cast("int")).alias(
                "to_date"
            ),
            F.col("balance").alias("start_balance"),
            "end_balance",
        )
    )
