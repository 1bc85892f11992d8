import pytest
from pyspark.ml.linalg import Vectors

from tests.compare import values
from tidemark.models.withdrawals import FEATURE_COUNT, fit_risk, score_risk
from tidemark.sources.tables import Table


def test_risk_scores_match_model_probabilities_after_observed_write(
    spark, frames, folder
):
    Table(spark, folder, "id long").append(spark.range(1))
    rows = [
        (n, n % 3 == 0, [float(n % 3), *[n / 10] * (FEATURE_COUNT - 1)])
        for n in range(12)
    ]
    examples = frames.of("id int, fell boolean, features array<double>", rows)
    model = fit_risk(examples)
    expected = [
        model.predictProbability(Vectors.dense(features))[1] for _, _, features in rows
    ]
    risks = [risk for _, risk in values(score_risk(examples, model), "id", "risk")]
    assert risks == pytest.approx(expected, rel=1e-12)
