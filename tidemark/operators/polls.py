"""Build snapshots from recorded contract calls.

A poll queries one contract for a wallet's balance and the token's decimals and symbol, with up to
three attempts each. Calls have at-least-once delivery, so every step tolerates duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.newest import hash_prefixed_keys
from tidemark.functions.amounts import scale_amount
from tidemark.functions.replies import (
    decode_string,
    decode_uint8,
    decode_uint256,
    reply_bytes,
)
from tidemark.operators.closes import BY_TOKEN
from tidemark.operators.watchlist import Watchlist, with_canonical_addresses

POLL = ("run_at", "queried_at", "wallet", "token_address")
# Maps each contract method to the column that holds its decoded reply.
REPLY_COLUMNS = {"balanceOf": "raw_balance", "decimals": "decimals", "symbol": "symbol"}


def decode_calls(calls: DataFrame) -> DataFrame:
    """Decode each reply into its method's column and add a ``status`` column.

    The status is ``error`` if the call failed, ``ok`` if the reply decodes, else ``malformed``.
    """
    method, reply = F.col("method"), F.col("reply")
    has_balance = (method == "balanceOf") & reply.isNotNull()
    is_decoded = (
        has_balance | F.col("decimals").isNotNull() | F.col("symbol").isNotNull()
    )
    status = (
        F.when(F.col("error").isNotNull(), "error")
        .when(is_decoded, "ok")
        .otherwise("malformed")
    )
    return (
        calls.withColumn(
            "reply", F.when(F.col("error").isNull(), reply_bytes(F.col("result_hex")))
        )
        .withColumns(
            {
                "raw_balance": F.when(has_balance, decode_uint256(reply)),
                "decimals": F.when(method == "decimals", decode_uint8(reply)),
                "symbol": F.when(method == "symbol", decode_string(reply)),
            }
        )
        .withColumn("status", status)
        .drop("reply")
    )


def decode_replies(calls: DataFrame) -> DataFrame:
    """Return deduplicated calls with their status and decoded reply."""
    decoded = decode_calls(calls)
    return decoded.select(
        "call_id", "method", "status", *REPLY_COLUMNS.values()
    ).distinct()


def best_replies(calls: DataFrame) -> DataFrame:
    """Return one row per poll with the earliest valid reply for each method, or null if none.

    Each reply is a struct of ``attempt``, ``call_id`` and ``value``, so partial results for a poll
    can be combined with ``merge_replies``.
    """
    reply_structs = (
        F.when(
            F.col(name).isNotNull(),
            F.struct("attempt", "call_id", F.col(name).alias("value")),
        )
        for name in REPLY_COLUMNS.values()
    )
    candidates = (
        decode_calls(calls)
        .select(*POLL, *reply_structs)
        .toDF(*POLL, *REPLY_COLUMNS.values())
    )
    return merge_replies(candidates)


def merge_replies(replies: DataFrame) -> DataFrame:
    """Merge rows with the ``best_replies`` schema into one row per poll."""
    earliest_replies = (F.min(name).alias(name) for name in REPLY_COLUMNS.values())
    return (
        replies.groupBy(*hash_prefixed_keys(POLL))
        .agg(*earliest_replies)
        .select(*POLL, *REPLY_COLUMNS.values())
    )


def assemble_snapshots(replies: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Convert each poll from ``best_replies`` to a snapshot, or set its rejection ``reason``.

    Missing decimals default to the watchlist's fallback. A missing balance or symbol, or an amount
    too large to store, rejects only that poll. ``recorded_wallet`` preserves the original address.
    """
    recorded = replies.withColumns(
        {f"recorded_{name}": F.col(name) for name in BY_TOKEN}
    )
    rejection_reason = (
        F.when(~F.col("is_target"), "unwatched")
        .when(F.col("raw_balance").isNull(), "no_balance")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("balance").isNull(), "too_large")
    )
    return (
        watchlist.mark(with_canonical_addresses(recorded), spread_by="queried_at")
        .withColumns({name: F.col(name)["value"] for name in REPLY_COLUMNS.values()})
        .withColumn("token_address", F.col("recorded_token_address"))
        .withColumn("decimals", F.coalesce("decimals", "fallback_decimals"))
        .withColumn("balance", scale_amount(F.col("raw_balance"), F.col("decimals")))
        .withColumn("reason", rejection_reason)
        .select(
            *POLL,
            "symbol",
            "decimals",
            "raw_balance",
            "balance",
            "reason",
            "recorded_wallet",
        )
    )


def poll_successes(calls: DataFrame) -> DataFrame:
    """Return one row per poll, with ``ok`` set if it returned both a balance and a symbol."""
    succeeded = _has_ok_reply("balanceOf") & _has_ok_reply("symbol")
    return decode_calls(calls).groupBy(*POLL).agg(succeeded.alias("ok"))


def poll_outcomes(calls: DataFrame) -> DataFrame:
    """Return each poll's outcome, last error, and attempt, retry and endpoint counts."""
    outcome = (
        F.when(~_has_ok_reply("balanceOf"), "no_balance")
        .when(~_has_ok_reply("symbol"), "no_symbol")
        .when(~_has_ok_reply("decimals"), "fallback")
        .otherwise("complete")
    )
    return (
        decode_calls(calls)
        .select(
            *POLL,
            "call_id",
            "method",
            "attempt",
            "called_at",
            "endpoint",
            "error",
            "status",
        )
        .distinct()
        .groupBy(*POLL)
        .agg(
            outcome.alias("outcome"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_distinct("endpoint").alias("endpoints"),
            last_error().alias("last_error"),
        )
    )


def last_error() -> Column:
    """Return an aggregate expression for the most recent non-null call error."""
    failure = F.when(
        F.col("error").isNotNull(), F.struct("called_at", "call_id", "error")
    )
    return F.max(failure)["error"]


def _has_ok_reply(method: str) -> Column:
    return F.bool_or((F.col("method") == method) & (F.col("status") == "ok"))
