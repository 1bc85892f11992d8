"""Token ownership metrics. A holding is a wallet's latest balance, regardless of age."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.dealing import latest_by_wallet
from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.newest import recency
from tidemark.distributed.ordering import with_running_aggregates
from tidemark.distributed.quantiles import exact_quantiles
from tidemark.functions.amounts import zero
from tidemark.functions.exact import Parts, exact_sum
from tidemark.functions.periods import WEEK
from tidemark.operators.closes import BY_TOKEN, closes, forward_fill_daily_closes
from tidemark.operators.watchlist import get_valid_tokens

DEBT_SUFFIX = "DEBT"
HOLDING_QUANTILES = {
    "p50": Fraction(1, 2),
    "p90": Fraction(9, 10),
    "p99": Fraction(99, 100),
}
TOP_HOLDER_SALT_BUCKETS = 1024


def holding_totals() -> list[Column]:
    """Return the ``wallets``, ``holders`` and ``total_balance`` aggregate expressions.

    They assume one balance per wallet in each group.
    """
    return [
        F.count("*").alias("wallets"),
        F.count_if(F.col("balance") > 0).alias("holders"),
        exact_sum(F.col("balance")).alias("total_balance"),
    ]


def token_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate holdings per token and day, counting each wallet once, even on unpolled days."""
    return (
        forward_fill_daily_closes(snapshots)
        .groupBy("token_address", "day")
        .agg(*holding_totals())
    )


def top_holders(snapshots: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` holders of each token with their share of all positive holdings.

    Holders are first ranked within salt buckets to bound the input to each token's final ranking.
    """
    holdings = _positive_holdings(snapshots)
    totals = holdings.groupBy("token_address").agg(
        Parts.of(F.col("balance")).summed().to_double().alias("total")
    )

    def select_top_holders(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("balance"), "wallet"
        )
        ranked = df.withColumn("ordinal", F.row_number().over(rank_window))
        return ranked.filter(F.col("ordinal") <= count)

    candidates = select_top_holders(
        holdings,
        "token_address",
        F.pmod(F.hash("wallet"), F.lit(TOP_HOLDER_SALT_BUCKETS)),
    )
    share = (F.col("balance").cast("double") / F.col("total")).alias("share")
    return (
        select_top_holders(candidates, "token_address")
        .join(totals, "token_address")
        .select("token_address", "ordinal", "wallet", "balance", share)
    )


def holder_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute each token's Gini coefficient, minimum holders for a majority, and top 1% share.

    All three derive from each holding's rank and running total in descending balance order. The
    pairwise sum in the Gini coefficient equals the sum of each holding times (n + 1 - 2 * rank).
    """
    holdings = checkpoint(_positive_holdings(snapshots))
    parts = Parts.of(F.col("balance"))
    totals = holdings.groupBy("token_address").agg(
        F.count("*").alias("holders"),
        F.sum(parts.whole).alias("total_whole"),
        F.sum(parts.fraction).alias("total_fraction"),
        F.min("balance").alias("smallest"),
    )
    ranked = with_running_aggregates(
        holdings,
        ["token_address"],
        [F.desc("balance"), "wallet"],
        F.sum,
        rank=F.lit(1),
        held_whole=parts.whole,
        held_fraction=parts.fraction,
    )
    holders, rank = F.col("holders"), F.col("rank")
    total = Parts(F.col("total_whole"), F.col("total_fraction"))
    running_total = Parts(F.col("held_whole"), F.col("held_fraction"))
    # The weights sum to 0, so subtracting the minimum balance only reduces rounding error.
    gini_term = (F.col("balance") - F.col("smallest")).cast("double") * (
        holders + 1 - 2 * rank
    )
    has_majority = running_total.minus(total.minus(running_total)).is_positive()
    top_percent_share = F.when(
        (rank - 1) * 100 < holders, running_total.to_double() / total.to_double()
    )
    return (
        LookupJoin(totals, ["token_address"])
        .join(ranked, spread_by="wallet")
        .groupBy("token_address", "holders", "total_whole", "total_fraction")
        .agg(
            (F.sum(gini_term) / (holders * total.to_double())).alias("gini"),
            F.min(F.when(has_majority, rank)).alias("majority_holders"),
            F.max(top_percent_share).alias("top_percent_share"),
        )
        .drop("total_whole", "total_fraction")
    )


def balance_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of positive weekly closes per token and week.

    Quantiles are exact because Spark's sketches use doubles and would return amounts that match no
    actual balance.
    """
    positive_closes = closes(snapshots, WEEK, BY_TOKEN).filter(F.col("balance") > 0)
    keys = ["token_address", "bucket"]
    quantiles = exact_quantiles(
        positive_closes, keys, "balance", HOLDING_QUANTILES, spread_by="wallet"
    )
    return quantiles.withColumnsRenamed({"bucket": "week", "count": "holders"})


def net_positions(snapshots: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute supplied, borrowed and net balances and the debt ratio per wallet and asset.

    An asset is a watchlist label whose ``DEBT``-suffixed counterpart is also on the watchlist.
    """
    normalized = snapshots.select(
        "wallet", "id", "queried_at", "balance", "token_address"
    ).withColumn("token_address", F.lower("token_address"))

    def get_latest_balance(condition: Column) -> Column:
        return F.coalesce(
            F.max_by("balance", F.when(condition, F.col("recency"))), zero()
        )

    supplied = F.col("supplied")
    borrowed = F.col("borrowed")
    return (
        LookupJoin(_asset_tokens(tokens), ["token_address"])
        .join(normalized, spread_by="id")
        .withColumn("recency", recency())
        .groupBy("wallet", "asset")
        .agg(
            get_latest_balance(~F.col("is_debt")).alias("supplied"),
            get_latest_balance(F.col("is_debt")).alias("borrowed"),
        )
        .withColumn("net", supplied - borrowed)
        .withColumn(
            "debt_ratio", F.try_divide(borrowed.cast("double"), supplied.cast("double"))
        )
    )


def _positive_holdings(snapshots: DataFrame) -> DataFrame:
    return latest_by_wallet(snapshots, BY_TOKEN, ["balance"]).filter(
        F.col("balance") > 0
    )


def _asset_tokens(tokens: DataFrame) -> DataFrame:
    """Return each asset's supply and debt tokens, keeping the first entry for duplicate labels."""
    tokens_by_label = (
        get_valid_tokens(tokens)
        .groupBy("label")
        .agg(F.min_by("token_address", "token_entry_id").alias("token_address"))
    )
    join_condition = F.col("debt.label") == F.concat("supply.label", F.lit(DEBT_SUFFIX))
    token_pair = F.array(
        F.struct("supply.token_address", F.lit(False).alias("is_debt")),
        F.struct("debt.token_address", F.lit(True).alias("is_debt")),
    )
    return (
        tokens_by_label.alias("supply")
        .join(tokens_by_label.alias("debt"), join_condition)
        .select(F.col("supply.label").alias("asset"), F.inline(token_pair))
    )
