"""Forecasting, segmentation, risk scoring and anomaly detection on the balance history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.functions.periods import FIRST_MONDAY, WEEK, to_utc
from tidemark.models import anomalies, forecast, segments, withdrawals
from tidemark.plans.defaults import NOW
from tidemark.sources.inputs import read_input

log = logging.getLogger(__name__)


def balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holding's balance one week ahead from its compound growth trend."""
    return forecast.balance_forecast(read_input(spark, data_dir, "balances"))


def wallet_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster wallets by their frequency of large balance changes and save the model."""
    output = output or new_checkpoint_path(spark, "segment-model")
    return segments.wallet_segments(read_input(spark, data_dir, "balances"), output)


def withdrawal_risk(
    spark: SparkSession, data_dir: str, now: datetime = NOW, output: str | None = None
) -> DataFrame:
    """Train a model to predict weekly balance drops over 10% and score the last complete week."""
    last_complete_week = to_utc(now) - (now - FIRST_MONDAY) % WEEK - WEEK
    snapshots_df = read_input(spark, data_dir, "balances")
    assessment = withdrawals.assess_withdrawal_risk(snapshots_df, last_complete_week)
    assessment.save(output or new_checkpoint_path(spark, "risk-model"))
    log.info(
        "area under the ROC curve in the held-out week: %s", assessment.area_under_roc
    )
    return assessment.scores


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot for anomalies: spurious zeros, stale readings and incorrect decimals."""
    return anomalies.snapshot_anomaly_scores(read_input(spark, data_dir, "balances"))
