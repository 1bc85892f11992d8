"""A balance store optimized for wallet and wallet-token lookups over a large history.

Lowercase copies of both addresses are stored so that case-insensitive predicates can be pushed down
to the files. Each level of the layout then prunes the data further::

    <store>/load=<name>/shards=64/shard=17/part-*.parquet

- Each wallet hashes to one *shard* partition per load, so all other partitions are pruned.
- Rows are sorted by wallet, token and time, so min/max statistics skip most *row groups*. Bloom
  filters skip those whose range covers the wallet but that do not contain it.
- Small *pages* and the page index narrow the scan to the token and time range.

Each load derives its shard count from its row count and records it in its path for readers.
"""

import math
import re
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas
from tidemark.sources.folders import Folder
from tidemark.sources.tables import create_empty_df, enable_timestamp_statistics

WALLET_KEY, TOKEN_KEY = "wallet_key", "token_key"
INDEXED_SCHEMA = (
    f"{schemas.BALANCES}, {WALLET_KEY} string, {TOKEN_KEY} string, "
    "load string, shards int, shard int"
)
# Empty marker file that identifies the indexed layout to readers.
INDEX_MARKER = "_indexed"


@dataclass(frozen=True)
class Granularity:
    """Target row counts per shard, row group and page."""

    shard: int = 32_000_000
    row_group: int = 250_000
    page: int = 2_000

    def writer_options(self) -> dict[str, int | bool]:
        """Return the Parquet writer options."""
        return {
            "parquet.block.row.count.limit": self.row_group,
            "parquet.page.row.count.limit": self.page,
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.enabled#{WALLET_KEY}": True,
            f"parquet.bloom.filter.enabled#{TOKEN_KEY}": True,
            # Dictionary-encoded columns get no Bloom filter. The small token dictionary is already
            # an exact filter, but a wallet dictionary can take as long to read as the column.
            f"parquet.enable.dictionary#{WALLET_KEY}": False,
        }


class IndexedStore:
    """Stores unmodified snapshots at ``path``. History operators use its keys automatically."""

    def __init__(
        self, spark: SparkSession, path: str, granularity: Granularity = Granularity()
    ) -> None:
        self.spark = spark
        self.granularity = granularity
        self._folder = Folder(spark, path)

    @property
    def exists(self) -> bool:
        """Whether any load, even an empty one, has been committed."""
        return self._folder.exists(INDEX_MARKER)

    def scan(self) -> DataFrame:
        """Read all committed loads, including their key and partition columns."""
        if not self.exists:
            return create_empty_df(self.spark, INDEXED_SCHEMA)
        return self.spark.read.schema(INDEXED_SCHEMA).parquet(self._folder.path)

    def append(self, snapshots: DataFrame, load: str | None = None) -> None:
        """Append snapshots atomically. A named ``load`` is idempotent: it is only written once.

        Range partitioning on the sort columns spreads even a heavily skewed wallet across tasks.
        """
        if load is not None and not re.fullmatch(r"[\w-]+", load, re.ASCII):
            raise ValueError(f"{load!r} is not a plain name")
        if not self.exists and any(
            not _is_store_entry(name) for name in self._folder.names()
        ):
            raise ValueError(f"{self._folder.path} holds other data")
        self._folder.write_once(
            f"load={load or uuid4().hex}", partial(self._write, snapshots)
        )
        if not self.exists:
            self._folder.publish(INDEX_MARKER, "")

    def _write(self, snapshots: DataFrame, path: str) -> None:
        shards = max(math.ceil(snapshots.count() / self.granularity.shard), 1)
        sort_columns = ("shard", WALLET_KEY, TOKEN_KEY, "queried_at", "id")
        sorted_df = (
            snapshots.select(*schemas.BALANCE_COLUMNS)
            .withColumns(
                {WALLET_KEY: F.lower("wallet"), TOKEN_KEY: F.lower("token_address")}
            )
            .withColumn("shard", _compute_shard(F.col(WALLET_KEY), F.lit(shards)))
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        with enable_timestamp_statistics(self.spark):
            writer = sorted_df.write.options(**self.granularity.writer_options())
            writer.parquet(f"{path}/shards={shards}", partitionBy="shard")


def matches_wallet(snapshots: DataFrame, wallet: str) -> Column:
    """Build a predicate for a wallet given in any case. Unindexed stores hold lowercase wallets."""
    wallet_key = F.lower(F.lit(wallet))
    if WALLET_KEY not in snapshots.columns:
        return F.col("wallet") == wallet_key
    return (F.col(WALLET_KEY) == wallet_key) & (
        F.col("shard") == _compute_shard(wallet_key, F.col("shards"))
    )


def matches_token(snapshots: DataFrame, token_address: str) -> Column:
    """Build a case-insensitive predicate for a token address."""
    token_key = F.lower(F.lit(token_address))
    stored_key = F.col(TOKEN_KEY)
    address_matches = F.lower("token_address") == token_key
    if TOKEN_KEY not in snapshots.columns:
        return address_matches
    if WALLET_KEY in snapshots.columns:
        return stored_key == token_key
    # A date-partitioned store may still contain files written without the key column.
    return address_matches & ((stored_key == token_key) | stored_key.isNull())


def _compute_shard(wallet_key: Column, shards: Column) -> Column:
    return F.pmod(F.hash(wallet_key), shards)


def _is_store_entry(name: str) -> bool:
    return name.startswith(("load=", "_draft-", INDEX_MARKER))
