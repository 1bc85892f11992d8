"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.ordering import PLACE, sliced, spans
from tidemark.functions.periods import quotient


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    spread_by: str,
) -> DataFrame:
    """Return each key's ``count`` n and, for each named quantile q, the value at rank ceil(q * n).

    Values are sorted globally, with ``spread_by`` as a tie-breaker so that duplicates do not skew
    one partition. Per-slice row counts then give the row ID of each target rank.
    """
    projected_df = df.select(*keys, value_col, F.hash(spread_by).alias("tie_break"))
    sliced_df = sliced(projected_df, keys, [value_col, "tie_break"])
    ranks = (
        F.struct(F.lit(name).alias("quantile"), _rank(fraction).alias("rank"))
        for name, fraction in quantiles.items()
    )
    rank_in_span = F.col("rank") - F.col("rows_before")
    target_positions = (
        spans(sliced_df, keys)
        .select("*", F.inline(F.array(*ranks)))
        .filter(rank_in_span.between(1, F.col("rows")))
        .select(
            "quantile", "count", (F.col("first_place") + rank_in_span - 1).alias(PLACE)
        )
    )
    agg_exprs = (
        F.max(F.when(F.col("quantile") == name, F.col(value_col))) for name in quantiles
    )
    matched_df = LookupJoin(checkpoint(target_positions), [PLACE]).join(
        sliced_df, spread_by=PLACE
    )
    return (
        matched_df.groupBy(*keys, "count")
        .agg(*agg_exprs)
        .toDF(*keys, "count", *quantiles)
    )


def _rank(fraction: Fraction) -> Column:
    return quotient(F.col("count") * fraction.numerator - 1, fraction.denominator) + 1
