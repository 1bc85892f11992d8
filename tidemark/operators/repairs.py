"""Restate snapshots that were scaled with incorrect fallback decimals.

When a contract returns no decimals, the poll uses the configured fallback. If the fallback is
wrong, the balance is off by a power of ten and reports show a false loss or gain. The raw amount
is unaffected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.functions.amounts import MAX_DECIMALS, scale_amount

KEPT = "kept"
REPAIRED = "repaired"
UNREPAIRABLE = "unrepairable"


def true_decimals(snapshots: DataFrame) -> LookupJoin:
    """Build a lookup of the decimals used by more than half of each contract's snapshots.

    Contracts without a valid majority value are omitted.
    """
    majority_decimals = (
        snapshots.groupBy("token_address", "decimals")
        .count()
        .groupBy("token_address")
        .agg(
            F.max_by("decimals", "count").alias("true_decimals"),
            (2 * F.max("count") > F.sum("count")).alias("has_majority"),
        )
        .filter(F.col("has_majority") & F.col("true_decimals").between(0, MAX_DECIMALS))
    )
    return LookupJoin(
        checkpoint(majority_decimals.drop("has_majority")), ["token_address"]
    )


def restate_snapshots(snapshots: DataFrame, decimals_lookup: LookupJoin) -> DataFrame:
    """Rescale each snapshot to its contract's ``true_decimals`` and record the ``action`` taken.

    Repaired rows also include ``old_decimals`` and ``old_balance``. A row is unrepairable and left
    unchanged if its raw amount is not a plain number or would scale to 10^19 tokens or more.
    """
    expected_decimals = F.col("true_decimals")
    corrected_balance = F.col("true_balance")
    needs_repair = F.col("decimals") != expected_decimals
    is_repaired = corrected_balance.isNotNull()
    action = (
        F.when(is_repaired, REPAIRED).when(needs_repair, UNREPAIRABLE).otherwise(KEPT)
    )
    return (
        decimals_lookup.join(snapshots, spread_by="id", how="left")
        .withColumn(
            "true_balance",
            F.when(needs_repair, scale_amount(F.col("raw_balance"), expected_decimals)),
        )
        .withColumns(
            {
                "action": action,
                "old_decimals": F.when(is_repaired, F.col("decimals")),
                "old_balance": F.when(is_repaired, F.col("balance")),
                "decimals": F.when(is_repaired, expected_decimals).otherwise(
                    F.col("decimals")
                ),
                "balance": F.coalesce(corrected_balance, "balance"),
            }
        )
        .select(*snapshots.columns, "action", "old_decimals", "old_balance")
    )
