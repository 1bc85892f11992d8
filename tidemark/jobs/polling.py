"""Polling job: query the RPC nodes for every target and record each attempt in the call log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.dealing import last_by_wallet
from tidemark.functions.periods import DAY, to_utc
from tidemark.operators.history import filter_time_range
from tidemark.operators.polls import POLL, REPLY_COLUMNS, decode_calls
from tidemark.operators.watchlist import get_valid_endpoints
from tidemark.sources import schemas
from tidemark.sources.nodes import Poller, RetryPolicy, Transport, call_contracts
from tidemark.sources.tables import NumberedTable

# Metadata key identifying the last run written to a table.
LAST_RUN_KEY = "last_run"


class CallLog(NumberedTable):
    """A table with one row per contract call attempt."""

    tied_by = POLL
    arrival = ("called_at", "attempt")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schemas.RPC_CALLS, dated_by="queried_at", sorted_by=POLL
        )

    def add_run(self, attempts: DataFrame, run_at: datetime) -> DataFrame:
        """Execute and store a run's attempts unless it is the last run logged. Return its rows."""
        run_id = to_utc(run_at).isoformat()
        if self.notes.get(LAST_RUN_KEY) != run_id:
            # A retried task produces different rows, so checkpoint them before the shuffle.
            self.insert(checkpoint(attempts), **{LAST_RUN_KEY: run_id})
        return self.calls_of(run_at)

    def calls_of(self, run_at: datetime) -> DataFrame:
        """Return the calls logged for the given run."""
        run_at = to_utc(run_at)
        # Poll timestamps come from executor clocks, which may lag, so allow for clock skew.
        recent_df = filter_time_range(self.scan(), start=run_at - DAY)
        return recent_df.filter(F.col("run_at") == run_at).select(*self.schema.names)


def failover_order(endpoints: DataFrame) -> list[str]:
    """Return the distinct valid node URLs in their configured priority order."""
    return [
        node.endpoint
        for node in get_valid_endpoints(endpoints).orderBy("priority").collect()
    ]


def poll_balances(
    targets: DataFrame,
    endpoints: DataFrame,
    transport: Transport,
    call_log: CallLog,
    run_at: datetime,
    max_connections: int | None = None,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Poll the targets once, write the attempts to ``call_log`` and return the stored rows.

    ``run_at`` identifies the run and must not be in the future. Polling is skipped if it matches
    the last run logged. ``max_connections`` limits the number of concurrent calls.
    """
    poller = Poller(transport, failover_order(endpoints), retry_policy)
    return call_log.add_run(
        call_contracts(targets, poller, run_at, max_connections), run_at
    )


def call_results(calls: DataFrame) -> DataFrame:
    """Return the outcome per poll and method: ``reply`` string, attempt count and last endpoint."""
    last_attempts_df = last_by_wallet(
        calls,
        (*POLL, "method"),
        ["attempt"],
        ["attempt", "endpoint", "result_hex", "error"],
    )
    reply_columns = (F.col(name).cast("string") for name in REPLY_COLUMNS.values())
    return decode_calls(last_attempts_df).select(
        "wallet",
        "token_address",
        "method",
        F.col("error").isNull().alias("succeeded"),
        F.coalesce(*reply_columns).alias("reply"),
        F.col("attempt").alias("attempts"),
        "endpoint",
    )
