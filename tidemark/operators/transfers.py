"""Transfers between tracked wallets, and the groups of wallets that they connect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.components import connected_components
from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.newest import hash_prefixed_keys
from tidemark.operators.closes import daily_steps, token_closes


def matched_transfers(snapshots: DataFrame) -> DataFrame:
    """Infer a transfer where a token, day and amount have exactly one decrease and one increase.

    Changes are grouped by amount instead of self-joined, so a frequent amount produces one row.
    """
    keys = ("token_address", "day", "amount")
    is_decrease = F.col("change") < 0
    is_increase = F.col("change") > 0
    return (
        daily_steps(token_closes(snapshots))
        .filter((F.col("days") == 1) & (F.col("balance") != F.col("previous")))
        .withColumn(
            "amount", F.greatest("change", F.col("previous") - F.col("balance"))
        )
        .groupBy(*hash_prefixed_keys(keys))
        .agg(
            F.count("*").alias("changes"),
            F.max(F.when(is_decrease, F.col("wallet"))).alias("from_wallet"),
            F.max(F.when(is_increase, F.col("wallet"))).alias("to_wallet"),
        )
        .filter(F.col("changes") == 2)
        .select(*keys, "from_wallet", "to_wallet")
        .dropna()
    )


def linked_wallet_groups(snapshots: DataFrame) -> DataFrame:
    """Group wallets by connected component of the transfer graph, suggesting a common owner.

    A group is identified by its lowest wallet address. Wallets without transfers are singletons.
    """
    edges = (
        matched_transfers(snapshots)
        .select("from_wallet", "to_wallet")
        .toDF("source", "target")
    )
    members = connected_components(edges).withColumnRenamed("node", "wallet")
    groups = members.groupBy("component").agg(
        F.min("wallet").alias("group_wallet"), F.count("*").alias("group_size")
    )
    linked_wallets = LookupJoin(groups, ["component"]).join(members, spread_by="wallet")
    return (
        snapshots.select("wallet")
        .distinct()
        .join(linked_wallets, "wallet", "left")
        .select(
            "wallet",
            F.coalesce("group_wallet", "wallet").alias("group_wallet"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
