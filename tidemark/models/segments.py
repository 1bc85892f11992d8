"""K-means segmentation of wallets by behaviour, such as dormant, saving, spending or trading."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.functions.growth import moved_beyond
from tidemark.operators.closes import daily_steps, token_closes

SHARES = ("rise_share", "fall_share")
DEFAULT_SEGMENTS = 4
SEED = 7


def move_shares(snapshots: DataFrame) -> DataFrame:
    """Compute the fractions of each wallet's daily steps that rise or fall by more than 10%.

    Only steps that start from a positive close are counted.
    """
    is_large = F.col("is_large")
    change = F.col("change")
    return (
        daily_steps(token_closes(snapshots))
        .filter(F.col("previous") > 0)
        .withColumn("is_large", moved_beyond(F.col("balance"), F.col("previous")))
        .groupBy("wallet")
        .agg(
            (F.count_if(is_large & (change > 0)) / F.count("*")).alias("rise_share"),
            (F.count_if(is_large & (change < 0)) / F.count("*")).alias("fall_share"),
        )
    )


def fit_segments(
    shares: DataFrame, num_segments: int = DEFAULT_SEGMENTS
) -> KMeansModel:
    """Fit k-means on the distinct pairs of shares, weighted by wallet count.

    Empty input produces a single segment centred on zero rises and falls.
    """
    if shares.isEmpty():
        shares = shares.sparkSession.range(1).withColumns(
            dict.fromkeys(SHARES, F.lit(0.0))
        )
    points = shares.groupBy(*SHARES).agg(F.count("*").cast("double").alias("wallets"))
    kmeans = KMeans(
        k=num_segments,
        weightCol="wallets",
        predictionCol="segment",
        seed=SEED,
        maxIter=100,
        tol=1e-6,
    )
    # The default solver fails if there are fewer points than segments.
    return kmeans.setSolver("row").fit(_with_features(points))


def assign_segments(shares: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the nearest ``segment`` to each row returned by ``move_shares``."""
    return model.transform(_with_features(shares)).drop("features")


def wallet_segments(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Fit the model, save it to ``model_path`` (which must not exist) and segment every wallet.

    Use ``KMeansModel.load`` and ``assign_segments`` to assign new wallets to the same segments. If
    all wallets behave identically, the model has only segment 0.
    """
    shares = checkpoint(move_shares(snapshots))
    model = fit_segments(shares)
    model.save(model_path)
    return assign_segments(shares, model)


def _with_features(shares: DataFrame) -> DataFrame:
    return shares.withColumn("features", array_to_vector(F.array(*SHARES)))
