"""File scan metrics for reads of an indexed store."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.newest import recency
from tidemark.distributed.ordering import with_running_aggregates
from tidemark.operators.history import wallet_rows
from tidemark.sources.indexed import TOKEN_KEY, WALLET_KEY, IndexedStore
from tidemark.sources.tables import create_empty_df

# A mid-range address, which min/max statistics alone cannot prune.
UNKNOWN_WALLET = "0x" + "8" * 40
PROBE_SCHEMA = (
    "read_name string, wallet string, token_address string, records bigint, "
    "first_query timestamp, last_query timestamp, balance decimal(37,18), "
    "store_records bigint, rows_fetched bigint"
)


class ScanResult(NamedTuple):
    """A query's result ``rows``, with the number of rows and files scanned before filtering."""

    rows: DataFrame
    rows_fetched: int
    files_opened: int


def scan_with_metrics(df: DataFrame) -> ScanResult:
    """Execute a filtered file scan and return its rows along with Spark's scan metrics."""
    scan_df = df.select("*")
    result_df = checkpoint(scan_df)
    metrics = (
        scan_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    return ScanResult(
        result_df,
        *(metrics.apply(name).value() for name in ("numOutputRows", "numFiles")),
    )


def probe_reads(store: IndexedStore) -> DataFrame:
    """Return results and scan metrics for four wallet/token lookups; no rows for an empty store.

    The lookups use uppercase addresses. They cover the ``busiest``, ``middle`` and ``rarest`` pairs
    by row count, with ties broken by address, and the busiest pair's token in an unknown wallet
    (``stranger``).
    """
    snapshots = store.scan()
    pair_counts_df = checkpoint(snapshots.groupBy(WALLET_KEY, TOKEN_KEY).count())
    num_pairs, store_records = pair_counts_df.agg(F.count("*"), F.sum("count")).first()
    if not num_pairs:
        return create_empty_df(store.spark, PROBE_SCHEMA)

    probe_ranks = {"busiest": 1, "middle": (num_pairs + 1) // 2, "rarest": num_pairs}
    sort_order = [F.desc("count"), F.asc(WALLET_KEY), F.asc(TOKEN_KEY)]
    ranked_df = with_running_aggregates(
        pair_counts_df, [], sort_order, F.sum, place=F.lit(1)
    )
    selected_rows = ranked_df.filter(
        F.col("place").isin(*probe_ranks.values())
    ).collect()
    pairs_by_rank = {
        row.place: (row[WALLET_KEY], row[TOKEN_KEY]) for row in selected_rows
    }
    lookup_keys = {name: pairs_by_rank[rank] for name, rank in probe_ranks.items()}
    lookup_keys["stranger"] = UNKNOWN_WALLET, lookup_keys["busiest"][1]

    def run_probe(name: str, wallet: str, token: str) -> DataFrame:
        scan_result = scan_with_metrics(
            wallet_rows(
                snapshots, *(_ascii_upper(address) for address in (wallet, token))
            )
        )
        return scan_result.rows.agg(
            *map(F.lit, (name, wallet, token)),
            F.count("*"),
            F.min("queried_at"),
            F.max("queried_at"),
            F.max_by("balance", recency()),
            *map(F.lit, (store_records, scan_result.rows_fetched)),
        )

    probe_dfs = (run_probe(name, *pair) for name, pair in lookup_keys.items())
    return reduce(
        DataFrame.union, probe_dfs, create_empty_df(store.spark, PROBE_SCHEMA)
    )


def _ascii_upper(address: str) -> str:
    return address.encode().upper().decode()
