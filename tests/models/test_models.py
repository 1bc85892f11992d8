import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from tests.compare import records, values
from tests.rows import ALICE, BOB, CAROL, day, series, snapshot
from tidemark.functions.periods import WEEK
from tidemark.models import anomalies, forecast, segments, withdrawals
from tidemark.plans import predictions
from tidemark.sources.inputs import read_input

HELD_OUT_WEEK = day(-35)


def test_forecast_extrapolates_trend_across_gaps(frames):
    rows = series(1, 2, None, 0, 16) + series(*["0.3"] * 5, wallet=BOB)
    rows += series(1, 2, 3, 0, wallet=CAROL)
    result = forecast.balance_forecast(frames.snapshots(rows))
    assert values(
        result, "closes_used", "daily_growth", "forecast_day", "forecast_balance"
    ) == [
        (3, pytest.approx(2), day(11), pytest.approx(2048)),
        (5, 1.0, day(11), 0.3),
    ]


def test_wallets_are_assigned_to_nearest_centroid(spark, sample_dir, folder):
    assigned = predictions.wallet_segments(spark, sample_dir, output=folder)
    clusters = defaultdict(list)
    for segment, *point in values(assigned, "segment", *segments.SHARES):
        clusters[segment].append(point)
    centroids = {
        segment: list(map(fmean, zip(*points))) for segment, points in clusters.items()
    }

    assert centroids.keys() == {0, 1, 2, 3}
    for segment, points in clusters.items():
        assert {
            min(centroids, key=lambda s: math.dist(centroids[s], p)) for p in points
        } == {segment}
    reassigned = segments.assign_segments(
        assigned.drop("segment"), KMeansModel.load(folder)
    )
    assert values(reassigned, "wallet", "segment") == values(
        assigned, "wallet", "segment"
    )


@pytest.mark.parametrize(
    ("closes", "expected"), [((1, 2, 2), [(0.5, 0.0, 0)]), ((), [])]
)
def test_saves_usable_model_with_zero_or_one_wallet(frames, folder, closes, expected):
    assigned = segments.wallet_segments(frames.snapshots(series(*closes)), folder)
    assert values(assigned, *segments.SHARES, "segment") == expected
    new_wallet = segments.move_shares(frames.snapshots(series(9, 1, wallet=BOB)))
    assert values(
        segments.assign_segments(new_wallet, KMeansModel.load(folder)), "segment"
    ) == [0]


def test_withdrawal_risk_auc_on_held_out_week(spark, large_sample_dir, folder, caplog):
    caplog.set_level("INFO", "tidemark")
    scores = records(
        predictions.withdrawal_risk(spark, large_sample_dir, output=folder)
    )
    positives, negatives = (
        [s["risk"] for s in scores if s["fell"] == label] for label in (True, False)
    )
    expected_auc = fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    (logged_auc,) = caplog.records[-1].args

    assert expected_auc >= 0.65
    assert logged_auc == pytest.approx(expected_auc, abs=0.005)
    assert values(spark.read.json(f"{folder}/quality"), "area_under_roc") == [
        logged_auc
    ]
    assert LogisticRegressionModel.load(folder).numFeatures == withdrawals.FEATURE_COUNT


def test_held_out_week_does_not_leak_into_risk_scores(spark, sample_dir):
    def compute_risks(snapshots):
        scores = withdrawals.assess_withdrawal_risk(snapshots, HELD_OUT_WEEK).scores
        return {
            (row["wallet"], row["token_address"]): row["risk"]
            for row in records(scores)
        }

    history = read_input(spark, sample_dir, "balances")
    is_train = F.col("queried_at") < HELD_OUT_WEEK
    zeroed = history.filter(~is_train).withColumn(
        "balance", F.lit(0).cast("decimal(37,18)")
    )
    assert compute_risks(history.filter(is_train).union(zeroed)) == pytest.approx(
        compute_risks(history), abs=1e-9
    )


def test_risk_scores_are_defined_without_training_data(frames):
    snapshots = frames.snapshots(series(10, 1, every=7))
    assessment = withdrawals.assess_withdrawal_risk(snapshots, day(0) + WEEK)
    assert values(assessment.scores, "fell", "risk") == [(True, 0.5)]
    assert assessment.area_under_roc is None
    with pytest.raises(ValueError, match="Monday"):
        withdrawals.assess_withdrawal_risk(snapshots, day(1))


def test_flags_injected_anomalies_but_not_real_balance_changes(frames, many_partitions):
    accruing = [round(1000 * 1.0002**n * (3 if n >= 50 else 1), 6) for n in range(60)]
    accruing[10], accruing[20], accruing[30] = 0, accruing[19], accruing[30] * 5
    accruing[35], accruing[40] = accruing[32], round(accruing[40] / 10**6, 12)
    rows = series(*accruing)
    rows[40]["decimals"] = 24
    no_interest_rows = series(*[50] * 20, *[0] * 20, *[70] * 20, wallet=BOB)

    scored = anomalies.snapshot_anomaly_scores(
        frames.snapshots(rows + no_interest_rows)
    )

    assert values(scored.dropna(subset="anomaly"), "queried_at", "anomaly") == [
        (day(10), "false_zero"),
        (day(20), "stale"),
        (day(30), "spike"),
        (day(35), "stale"),
        (day(40), "wrong_decimals"),
    ]


def test_flags_latest_duplicate_and_consecutive_false_zeros(frames):
    accruing = [round(1000 * 1.0002**n, 6) for n in range(30)]
    corrupted = [
        0 if n in (5, 12, 13, 29) else balance for n, balance in enumerate(accruing)
    ]
    rows = [snapshot(20, 0), *series(*corrupted), snapshot(5, 0)]
    withdrawn = series(*accruing[:10], 0, 0, 0, wallet=BOB) + series(
        *accruing, 400, wallet=CAROL
    )

    scored = anomalies.snapshot_anomaly_scores(frames.snapshots(rows + withdrawn))

    assert values(
        scored.dropna(subset="anomaly"), "wallet", "queried_at", "anomaly"
    ) == [(ALICE, day(n), "false_zero") for n in (5, 5, 12, 13, 20, 29)]
    estimates = dict(
        values(scored.filter(scored.wallet == ALICE), "queried_at", "expected_balance")
    )
    assert [estimates[day(n)] for n in range(1, 30)] == pytest.approx(
        accruing[1:], abs=1e-4
    )


def test_every_snapshot_gets_a_score_in_range(spark, awkward_dir):
    scored = records(predictions.snapshot_anomaly_scores(spark, awkward_dir))
    ids = values(read_input(spark, awkward_dir, "balances"), "id")
    assert sorted(row["id"] for row in scored) == ids
    assert all(0 <= row["score"] <= 1 for row in scored)
