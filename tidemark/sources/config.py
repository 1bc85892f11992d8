"""Load a small TOML watchlist into the jobs' input tables.

The file has ``wallets``, ``rpc_urls`` (or a single ``rpc_url``) and one ``[[tokens]]`` section with
``label``, ``address`` and ``fallback_decimals`` per token. Entries are loaded as is; downstream
validation reports the invalid ones.
"""

import tomllib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import INPUT_TABLES

TOKEN_KEYS = ("label", "address", "fallback_decimals")


def read_config(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return ``watch_wallets``, ``watch_tokens`` and ``rpc_endpoints``, keyed by table name."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    urls = config.get("rpc_urls") or (
        [config["rpc_url"]] if "rpc_url" in config else []
    )
    rows_by_table = {
        "watch_wallets": [(wallet,) for wallet in config.get("wallets", [])],
        "watch_tokens": [
            tuple(map(token.get, TOKEN_KEYS)) for token in config.get("tokens", [])
        ],
        "rpc_endpoints": [(url,) for url in urls],
    }
    return {
        name: spark.createDataFrame(
            [(row_number, *row) for row_number, row in enumerate(rows, start=1)],
            INPUT_TABLES[name],
        )
        for name, rows in rows_by_table.items()
    }
