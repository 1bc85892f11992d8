"""Validate the configured wallets, tokens and node endpoints, and build the polling targets."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.functions.addresses import canonical_address, is_address, is_url
from tidemark.functions.amounts import MAX_DECIMALS
from tidemark.operators.closes import BY_TOKEN

MAX_LABEL_LENGTH = 100
TOKENS_PER_BUNDLE = 1000


class Watchlist:
    """The valid wallet and token entries, with canonical addresses. Invalid entries are skipped.

    A target is a watched (wallet, token) pair. Most jobs only test membership, which takes one
    lookup in each list; the cross product is built only when the pairs themselves are the output.
    """

    def __init__(self, wallets: DataFrame, tokens: DataFrame) -> None:
        self.wallet_entries = wallets.filter(
            _wallet_validation_error().isNull()
        ).select(
            F.col("entry_id").alias("wallet_entry_id"),
            canonical_address(F.col("wallet")).alias("wallet"),
        )
        self.token_entries = get_valid_tokens(tokens)

    @cached_property
    def wallets(self) -> LookupJoin:
        """Lookup of distinct ``wallet`` values, flagged as ``wallet_watched``."""
        distinct_wallets = checkpoint(self.wallet_entries.select("wallet").distinct())
        return LookupJoin(
            distinct_wallets.withColumn("wallet_watched", F.lit(True)), ["wallet"]
        )

    @cached_property
    def tokens(self) -> LookupJoin:
        """Lookup from each distinct ``token_address`` to its first entry's ``fallback_decimals``."""
        fallback = F.min_by("fallback_decimals", "token_entry_id").alias(
            "fallback_decimals"
        )
        distinct_tokens = checkpoint(
            self.token_entries.groupBy("token_address").agg(fallback)
        )
        return LookupJoin(distinct_tokens, ["token_address"])

    @property
    def target_count(self) -> int:
        """The number of distinct targets."""
        return self.wallets.count * self.tokens.count

    def entry_targets(self) -> DataFrame:
        """Return the cross product of wallet and token entries, keeping duplicate addresses."""
        return self._for_each_token(self.wallet_entries, self.token_entries).select(
            "wallet_entry_id", "token_entry_id", *BY_TOKEN, "label", "fallback_decimals"
        )

    def targets(self) -> DataFrame:
        """Return the distinct targets."""
        return self._for_each_token(
            self.wallets.rows.select("wallet"), self.tokens.rows.select("token_address")
        )

    def mark(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add ``is_target`` and ``fallback_decimals`` to rows with canonical addresses."""
        with_wallet = self.wallets.join(df, spread_by, how="left")
        is_target = (
            F.col("wallet_watched").isNotNull() & F.col("fallback_decimals").isNotNull()
        )
        return (
            self.tokens.join(with_wallet, spread_by, how="left")
            .withColumn("is_target", is_target)
            .drop("wallet_watched")
        )

    def _for_each_token(self, wallets: DataFrame, tokens: DataFrame) -> DataFrame:
        """Cross join wallets with tokens, hashing the tokens into buckets of bounded size."""
        bucket_count = tokens.count() // TOKENS_PER_BUNDLE + 1
        token_buckets = tokens.groupBy(
            F.pmod(F.hash(*tokens.columns), F.lit(bucket_count)).alias("bundle")
        ).agg(F.collect_list(F.struct(*tokens.columns)).alias("tokens"))
        replicated_wallets = wallets.withColumn(
            "bundle", F.explode(F.lit(list(range(bucket_count))))
        )
        joined = LookupJoin(token_buckets, ["bundle"]).join(
            replicated_wallets, spread_by="wallet"
        )
        return joined.select(*wallets.columns, F.inline("tokens"))


def with_canonical_addresses(df: DataFrame) -> DataFrame:
    """Replace ``wallet`` and ``token_address`` with their canonical forms, or null if invalid."""
    return df.withColumns({name: canonical_address(F.col(name)) for name in BY_TOKEN})


def get_valid_tokens(tokens: DataFrame) -> DataFrame:
    """Return the valid token entries, with canonical addresses."""
    return tokens.filter(_token_validation_error().isNull()).select(
        F.col("entry_id").alias("token_entry_id"),
        canonical_address(F.col("address")).alias("token_address"),
        "label",
        "fallback_decimals",
    )


def get_valid_endpoints(endpoints: DataFrame) -> DataFrame:
    """Return each distinct valid node URL as ``endpoint``, with its failover ``priority``."""
    valid_endpoints = endpoints.filter(is_url(F.col("url")))
    return valid_endpoints.groupBy(F.col("url").alias("endpoint")).agg(
        F.min("entry_id").alias("priority")
    )


def validate_config(
    wallets: DataFrame, tokens: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return each entry's first ``problem``, or its ``canonical`` form and any entry it duplicates."""
    entries = validate_entries(wallets=wallets, tokens=tokens, endpoints=endpoints)
    keys = ["list_name", "canonical"]
    duplicates = (
        entries.filter(F.col("canonical").isNotNull())
        .groupBy(*keys)
        .agg(F.min("entry_id").alias("first_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    duplicate_of = F.when(F.col("first_id") < F.col("entry_id"), F.col("first_id"))
    return (
        LookupJoin(duplicates, keys)
        .join(entries, spread_by="entry_id", how="left")
        .select(*entries.columns, duplicate_of.alias("repeat_of"))
    )


def validate_entries(**config_lists: DataFrame) -> DataFrame:
    """Return the ``problem`` and ``canonical`` form of each entry in the named config lists."""
    checks = {
        "wallets": (_wallet_validation_error(), canonical_address(F.col("wallet"))),
        "tokens": (_token_validation_error(), canonical_address(F.col("address"))),
        "endpoints": (F.when(~is_url(F.col("url")), "url"), F.col("url")),
    }

    def validate_list(name: str) -> DataFrame:
        problem, canonical = checks[name]
        return config_lists[name].select(
            F.lit(name).alias("list_name"),
            "entry_id",
            problem.alias("problem"),
            F.when(problem.isNull(), canonical).alias("canonical"),
        )

    return reduce(DataFrame.unionByName, map(validate_list, config_lists))


def watchlist_coverage(snapshots: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Classify each target and stored pair as ``covered``, ``never_stored`` or ``unwatched``."""
    stored = (
        snapshots.groupBy(*BY_TOKEN)
        .agg(F.count("*").alias("records"), F.max("queried_at").alias("last_query"))
        .withColumns({name: F.lower(name) for name in BY_TOKEN})
    )
    watched = watchlist.targets().withColumns(
        {"watched": F.lit(True), "records": F.lit(0)}
    )
    coverage = (
        F.when(F.max("watched").isNull(), "unwatched")
        .when(F.sum("records") == 0, "never_stored")
        .otherwise("covered")
    )
    return (
        stored.unionByName(watched, allowMissingColumns=True)
        .groupBy(*BY_TOKEN)
        .agg(
            coverage.alias("coverage"),
            F.sum("records").alias("records"),
            F.max("last_query").alias("last_query"),
        )
    )


def _wallet_validation_error() -> Column:
    return F.when(~is_address(F.col("wallet")), "address")


def _token_validation_error() -> Column:
    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    return (
        F.when(
            is_false_or_null(F.length("label").between(1, MAX_LABEL_LENGTH)), "label"
        )
        .when(~is_address(F.col("address")), "address")
        .when(
            is_false_or_null(F.col("fallback_decimals").between(0, MAX_DECIMALS)),
            "decimals",
        )
    )
