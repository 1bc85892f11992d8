"""Compound-growth forecasts per holding, fitted with Spark's regression aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import DAY, days_between, shift_timestamp
from tidemark.operators.closes import BY_TOKEN, token_closes

MIN_CLOSES = 3


def balance_forecast(
    snapshots: DataFrame, max_closes: int = 31, horizon_days: int = 7
) -> DataFrame:
    """Forecast each positive holding's balance ``horizon_days`` after its latest close.

    Fits a log-linear least-squares trend to the positive balances among the latest ``max_closes``
    closes. Both axes are relative to the latest close, which preserves precision for tiny rates
    and keeps a constant series exactly constant.
    """
    latest_first = Window.partitionBy(*BY_TOKEN).orderBy(F.desc("day"))
    points = (
        token_closes(snapshots)
        .withColumns(
            {
                "age": F.row_number().over(latest_first),
                "last_day": F.first("day").over(latest_first),
                "last_balance": F.first("balance").over(latest_first),
            }
        )
        .filter(
            (F.col("age") <= max_closes)
            & (F.col("balance") > 0)
            & (F.col("last_balance") > 0)
        )
        .withColumn("x", days_between(F.col("last_day"), F.col("day")))
        .withColumn("y", F.log(F.col("balance").cast("double") / F.col("last_balance")))
    )
    slope = F.regr_slope("y", "x")
    intercept = F.regr_intercept("y", "x")
    return (
        points.groupBy(*BY_TOKEN)
        .agg(
            F.count("*").cast("int").alias("closes_used"),
            F.exp(slope).alias("daily_growth"),
            shift_timestamp(F.max("day"), DAY, horizon_days).alias("forecast_day"),
            (F.max("last_balance") * F.exp(intercept + slope * horizon_days)).alias(
                "forecast_balance"
            ),
        )
        .filter(F.col("closes_used") >= MIN_CLOSES)
    )
