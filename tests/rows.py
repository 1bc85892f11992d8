"""Factories for test input rows. All addresses and node URLs are synthetic."""

import itertools
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import Record, records
from tidemark.operators.watchlist import Watchlist
from tidemark.sources.schemas import INPUT_TABLES

ALICE, BOB, CAROL = ("0x" + pair * 20 for pair in ("a1", "b2", "c3"))
GOLD, SILVER = "0x" + "dD" * 20, "0x" + "eE" * 20
NODE = "https://one.node.invalid"
OTHER_NODE = "https://two.node.invalid"

MONDAY = datetime(2026, 2, 2, tzinfo=UTC)
TICK = timedelta(microseconds=1)
MIN_POSITIVE_AMOUNT = "0.000000000000000001"
MAX_AMOUNT = "9999999999999999999.999999999999999999"

_ids = itertools.count(1)


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=number)


def snapshot(when: float | datetime, balance: Any = 1, **changes: Any) -> Record:
    """Build a snapshot row at a timestamp or day offset, with an auto-incrementing ID."""
    return {
        "id": next(_ids),
        "queried_at": when if isinstance(when, datetime) else day(when),
        "wallet": ALICE,
        "token_address": GOLD,
        "symbol": "GLD",
        "decimals": 18,
        "raw_balance": "1",
        "balance": None if balance is None else Decimal(str(balance)),
    } | changes


def series(*balances: Any, every: int = 1, **changes: Any) -> list[Record]:
    """Build snapshots ``every`` days apart, starting at ``MONDAY``. A None balance leaves a gap."""
    return [
        snapshot(index * every, balance, **changes)
        for index, balance in enumerate(balances)
        if balance is not None
    ]


def batch(
    batch_id: int, snapshots: list | None, received_at: datetime = MONDAY
) -> Record:
    """Build an insert batch row."""
    return {"batch_id": batch_id, "received_at": received_at, "snapshots": snapshots}


def encoded(value: int | str | bytes) -> str:
    """ABI-encode an integer, string or bytes as a hex contract return value."""
    if isinstance(value, int):
        return f"0x{value:064x}"
    data = value.encode() if isinstance(value, str) else value
    return f"0x{32:064x}{len(data):064x}{data.hex()}{'00' * (-len(data) % 32)}"


def rpc_call(method: str, response: int | str | None, **changes: Any) -> Record:
    """Build an RPC call row with an auto-incrementing ID. A None response marks it as failed."""
    return {
        "call_id": next(_ids),
        "run_at": MONDAY,
        "queried_at": MONDAY,
        "wallet": ALICE,
        "token_address": GOLD,
        "method": method,
        "attempt": 1,
        "called_at": MONDAY,
        "latency_ms": 10,
        "endpoint": NODE,
        "result_hex": None if response is None else encoded(response),
        "error": "timeout" if response is None else None,
    } | changes


def poll(
    amount: int | None = 1500,
    decimals: int | None = 3,
    symbol: str | None = "GLD",
    **changes: Any,
) -> list[Record]:
    """Build the ``balanceOf``, ``decimals`` and ``symbol`` call rows for one poll."""
    responses = {"balanceOf": amount, "decimals": decimals, "symbol": symbol}
    return [
        rpc_call(method, response, **changes) for method, response in responses.items()
    ]


class DataFrameFactory:
    """Create DataFrames and Parquet files from test rows."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def of(self, schema: str, rows: Iterable[Record | tuple]) -> DataFrame:
        """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
        return self.spark.createDataFrame(self._arrow(schema, rows))

    def deliver(self, path: str, schema: str, rows: Iterable[Record | tuple]) -> None:
        """Write the rows to a new Parquet file in the ``path`` directory."""
        Path(path).mkdir(parents=True, exist_ok=True)
        pq.write_table(self._arrow(schema, rows), f"{path}/{uuid4().hex}.parquet")

    def evaluate(
        self, expression: Column, schema: str, rows: Iterable[tuple]
    ) -> list[Any]:
        """Evaluate an expression for each row, using Spark codegen in a single task."""
        df = self.of(schema, rows).coalesce(1).select(expression.alias("value"))
        return [record["value"] for record in records(df)]

    def snapshots(self, rows: Iterable[Record]) -> DataFrame:
        return self.of("balances", rows)

    def calls(self, rows: Iterable[Record]) -> DataFrame:
        return self.of("rpc_calls", rows)

    def batches(self, rows: Iterable[Record]) -> DataFrame:
        return self.of("snapshot_batches", rows)

    def wallets(self, *addresses: str | None) -> DataFrame:
        return self.of("watch_wallets", enumerate(addresses, start=1))

    def tokens(self, *entries: tuple) -> DataFrame:
        return self.of(
            "watch_tokens", ((n, *entry) for n, entry in enumerate(entries, start=1))
        )

    def endpoints(self, *urls: str | None) -> DataFrame:
        return self.of("rpc_endpoints", enumerate(urls, start=1))

    def watchlist(self, *wallets: str) -> Watchlist:
        """Build a watchlist that tracks ``GOLD`` for the wallets, with 2 fallback decimals."""
        return Watchlist(self.wallets(*wallets), self.tokens(("Gold", GOLD, 2)))

    def _arrow(self, schema: str, rows: Iterable[Record | tuple]) -> pa.Table:
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(INPUT_TABLES.get(schema, schema))
        )
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ]
        return pa.Table.from_pylist(row_dicts, arrow_schema)
