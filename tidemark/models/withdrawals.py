"""Withdrawal risk: the probability that a holding falls by over 10% between weekly closes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.functions.growth import moved_beyond
from tidemark.functions.periods import (
    FIRST_MONDAY,
    WEEK,
    to_utc,
    shift_timestamp,
    week_bucket,
)
from tidemark.operators.closes import BY_TOKEN, daily_series_window, token_closes

MOVES = ("falls", "rises", "dips", "gains")
SCOPES = {"series": BY_TOKEN, "wallet": ("wallet",)}
FEATURE_COUNT = len(MOVES) * len(SCOPES) + 2
# Pseudo-counts of steps and moves for additive smoothing of the rates.
PRIOR_STEPS, PRIOR_MOVES = 20, 0.5


@dataclass(frozen=True)
class RiskAssessment:
    """A fitted model with its scores and ROC AUC on the held-out week."""

    model: LogisticRegressionModel
    scores: DataFrame
    area_under_roc: float | None

    def save(self, path: str) -> None:
        """Save the model to a new ``path``, with its held-out AUC as JSON under ``quality``."""
        self.model.save(path)
        auc = F.lit(self.area_under_roc).cast("double").alias("area_under_roc")
        one_row = self.scores.sparkSession.range(1, numPartitions=1)
        one_row.select(auc).write.json(f"{path}/quality")


def assess_withdrawal_risk(
    snapshots: DataFrame, held_out_week: datetime
) -> RiskAssessment:
    """Train on the weeks before ``held_out_week`` and score the holdings at the start of it.

    Snapshots from that week onwards affect only the ``fell`` label, never the predicted ``risk``.
    """
    held_out_week = to_utc(held_out_week)
    if (held_out_week - FIRST_MONDAY) % WEEK:
        raise ValueError(
            f"the held-out week must start on a Monday at 00:00 UTC: {held_out_week}"
        )
    examples = checkpoint(weekly_examples(snapshots)).filter(F.col("fell").isNotNull())
    model = fit_risk(examples.filter(F.col("week") < held_out_week - WEEK))
    scores = score_risk(
        examples.filter(F.col("week") == held_out_week - WEEK), model
    ).drop("week")
    return RiskAssessment(model, scores, area_under_roc(scores))


def weekly_examples(snapshots: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` and the ``fell`` label for each positive weekly close.

    The features are the frequencies of large and small moves to date, for both the series and its
    wallet. ``fell`` refers to the next week's close and is null if that week has none.
    """
    balance = F.col("balance")
    next_balance = F.col("next_balance")
    by_week = Window.partitionBy(*BY_TOKEN).orderBy("week")
    has_next_week = F.lead("week").over(by_week) == shift_timestamp(F.col("week"), WEEK)
    rates = (
        _cumulative_log_rate(move, keys) for keys in SCOPES.values() for move in MOVES
    )
    return (
        _weekly_moves(snapshots)
        .withColumn("features", F.array(*rates, F.log1p("falls"), F.log1p("rises")))
        .withColumn(
            "next_balance", F.when(has_next_week, F.lead(balance).over(by_week))
        )
        .filter(balance > 0)
        .withColumn(
            "fell", (next_balance < balance) & moved_beyond(next_balance, balance)
        )
        .select(*BY_TOKEN, "week", "balance", "fell", "features")
    )


def fit_risk(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to labelled rows of ``weekly_examples``."""
    observed = examples.select(
        "features", F.col("fell").cast("double"), F.lit(1.0).alias("weight")
    )
    # Add one low-weight example per class so the fit is well defined even without any falls.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), FEATURE_COUNT),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    regression = LogisticRegression(
        labelCol="fell", weightCol="weight", regParam=0.01, tol=1e-5
    )
    return regression.fit(_with_feature_vectors(observed.union(prior)))


def score_risk(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace the features of ``weekly_examples`` with ``risk``, the probability of a fall.

    Only the coefficients are sent to the executors. A newly fitted model references its session,
    which Spark 4.1 cannot serialise once the session has observed a write.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.col("features")[i] * weight for i, weight in weights
    )
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop("features")


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``fell``, or None unless both classes are present."""
    if scores.select("fell").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="fell")
    return evaluator.evaluate(scores.select("risk", F.col("fell").cast("double")))


def _weekly_moves(snapshots: DataFrame) -> DataFrame:
    """Compute the closing balance and daily step counts by move type, per series and week."""
    balance = F.col("balance")
    previous = F.col("previous")
    is_large = F.col("is_large")
    is_step = previous > 0
    return (
        token_closes(snapshots)
        .repartition("wallet")
        .withColumn("previous", F.lag(balance).over(daily_series_window()))
        .withColumn("is_large", moved_beyond(balance, previous))
        .groupBy(*BY_TOKEN, week_bucket(F.col("day")).alias("week"))
        .agg(
            F.max_by(balance, "day").alias("balance"),
            F.count_if(is_step).alias("steps"),
            F.count_if(is_step & is_large & (balance < previous)).alias("falls"),
            F.count_if(is_step & is_large & (balance > previous)).alias("rises"),
            F.count_if(is_step & ~is_large & (balance < previous)).alias("dips"),
            F.count_if(is_step & ~is_large & (balance > previous)).alias("gains"),
        )
    )


def _cumulative_log_rate(move: str, keys: tuple[str, ...]) -> Column:
    cumulative_window = Window.partitionBy(*keys).orderBy("week")
    moves = F.sum(move).over(cumulative_window)
    steps = F.sum("steps").over(cumulative_window)
    return F.log((moves + PRIOR_MOVES) / (steps + PRIOR_STEPS))


def _with_feature_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))
