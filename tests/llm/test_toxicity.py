import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, records, values
from tests.llm.texts import row_multiset, edge_case_documents, generate_text
from tidemark.llm.inputs import read_corpus
from tidemark.llm.ordinal import SparseMatrix, fit_cumulative_link, penalised_loss
from tidemark.llm.toxicity import SeverityModel, collect_examples
from tidemark.llm.words import split_terms

LABELS = "doc_id long, grade int"
# Made-up abusive words.
TOXIC_WORDS = ("grum", "snarf", "blort", "zünk")


def to_sparse(dense):
    rows, columns = np.nonzero(dense)
    return SparseMatrix(rows, columns, dense[rows, columns], dense.shape)


def graded_text(grade, seed):
    return " ".join(
        [
            generate_text(100, seed),
            *random.Random(seed).choices(TOXIC_WORDS, k=3 * grade**2),
        ]
    )


@pytest.fixture(scope="module")
def graded(corpus, frames):
    """Return documents and labels: half clean, half with severity grades 1 to 3."""
    labels = [(n, max(n % 6 - 2, 0)) for n in range(360)]
    return corpus((n, graded_text(grade, n)) for n, grade in labels), frames.of(
        LABELS, labels
    )


@pytest.fixture(scope="module")
def model(graded):
    return SeverityModel.fit(collect_examples(*graded))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = (to_sparse(rng.normal(size=(40, 3))), rng.integers(4, size=40), 0.3)
    params = np.array([-1, 0.2, 0.9, 0.5, -0.3, 1.1])
    loss_deltas = [
        penalised_loss(params + step, *loss_args)[0]
        - penalised_loss(params - step, *loss_args)[0]
        for step in np.eye(6) * 1e-6
    ]
    assert penalised_loss(params, *loss_args)[1] * 2e-6 == pytest.approx(
        loss_deltas, rel=1e-5
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    ranks = np.searchsorted(
        [-1, 0.5, 2], dense @ [2, -1, 0] + rng.logistic(size=20_000)
    )
    link = fit_cumulative_link(
        to_sparse(dense), np.array([0, 1, 2, 5])[ranks], ridge=0.1
    )
    assert link.grades.tolist() == [0, 1, 2, 5]
    assert link.weights == pytest.approx([2, -1, 0], abs=0.08)
    assert link.thresholds == pytest.approx([-1, 0.5, 2], abs=0.08)


def test_predicts_grades_for_held_out_documents(model, corpus):
    held_out = corpus((n % 4, graded_text(n % 4, seed=1000 + n)) for n in range(200))
    scored = model.score(held_out)
    assert scored.filter("grade = doc_id").count() >= 190
    assert scored.filter("toxic != (doc_id > 0)").isEmpty()
    means = scored.groupBy("doc_id").agg(F.avg("expected_severity").alias("mean"))
    assert values(means, "mean") == pytest.approx([0, 1, 2, 3], abs=0.15)


def test_scores_match_reference_implementation(model, corpus):
    weights = dict(zip(model.terms.tolist(), model.link.weights))

    def reference_score(doc_id, text):
        terms = re.findall(r"[^\W_]+", (text or "").lower())
        counts = Counter(split_terms(pa.array(terms, pa.string())).hashes.tolist())
        term_freqs = {
            term: 100 * count / (len(terms) + 20) for term, count in counts.items()
        }
        latent = sum(
            weights.get(term, 0) * math.sqrt(freq) for term, freq in term_freqs.items()
        )
        tail_probs = [
            1,
            *(
                1 / (1 + math.exp(cutpoint - latent))
                for cutpoint in model.link.thresholds
            ),
            0,
        ]
        grade_probs = [high - low for high, low in zip(tail_probs, tail_probs[1:])]
        return {
            "doc_id": doc_id,
            "toxic": tail_probs[1] >= 0.5,
            "toxic_probability": tail_probs[1],
            "expected_severity": sum(tail_probs[1:]),
            "grade": grade_probs.index(max(grade_probs)),
        }

    rows = [(n, graded_text(n % 4, seed=2000 + n).title()) for n in range(40)] + [
        (40, None)
    ]
    assert_same(
        records(model.score(corpus(rows))), [reference_score(*row) for row in rows]
    )


def test_weakest_predictive_term_is_used_in_large_vocabulary(corpus, frames):
    strong_terms = [f"grum{n}" for n in range(1200)]
    texts = [" ".join([f"text{n}", *strong_terms[n % 2 :: 2]]) for n in range(40)]
    texts += [f"{generate_text(40, seed)} snarf snarf" for seed in range(6)]
    labels = [(doc_id, int(doc_id < len(texts))) for doc_id in range(len(texts) + 200)]
    texts += [generate_text(40, seed) for seed in range(200)]
    examples = collect_examples(corpus(enumerate(texts)), frames.of(LABELS, labels))
    assert len(examples.terms) > 1200

    held_out = [
        (1, f"{generate_text(40, seed=-1)} snarf snarf"),
        (2, generate_text(40, seed=-1)),
    ]
    assert values(
        SeverityModel.fit(examples).score(corpus(held_out)).filter("toxic"), "doc_id"
    ) == [1]


def test_drop_toxic_keeps_edge_cases_and_removes_obfuscated_abuse(model, corpus):
    toxic_text = f"{generate_text(50, seed=1)} “GRUM”,Snarf!! ZÜNK$$$"
    documents = corpus(
        [*edge_case_documents(), (1, toxic_text), (1, toxic_text), (None, toxic_text)]
    )
    filtered = model.drop_toxic(documents)
    assert filtered.columns == documents.columns
    assert row_multiset(filtered, ["doc_id", "text"]) == Counter(edge_case_documents())


def test_binary_labels_are_split_into_three_grades(graded):
    documents, labels = graded
    binary_labels = labels.withColumn("grade", F.least("grade", F.lit(1)))
    grades = (
        collect_examples(documents, binary_labels)
        .split_top_grade()
        .grades.reshape(-1, 6)
    )
    assert [set(grades[:, index]) for index in (2, 3, 5)] == [{0}, {1}, {2}]


def test_training_sample_is_bounded_and_ignores_nulls_and_duplicates(
    graded, corpus, frames
):
    row_limited = collect_examples(*graded, sample_size=100)
    cell_limited = collect_examples(*graded, sample_size=100, sample_cells=60)
    assert row_limited.features.shape[0] == 100 > cell_limited.features.shape[0]
    assert 50 < len(cell_limited.features.values) <= 60
    assert cell_limited.terms.tolist() == row_limited.terms.tolist()
    documents = corpus([(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")])
    labels = frames.of(
        LABELS, [(1, 0), (2, 1), (3, 0), (3, 2), (4, None), (None, 1), (9, 1)]
    )
    assert collect_examples(documents, labels).grades.tolist() == [1, 2]


def test_model_without_labels_predicts_non_toxic(corpus, frames):
    examples = collect_examples(corpus([]), frames.of(LABELS, []))
    untrained = SeverityModel.fit(examples.split_top_grade())
    assert row_multiset(untrained.score(corpus([(1, "grum")]))) == Counter(
        [(1, False, 0, 0, 0)]
    )
    assert untrained.score(corpus([])).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    documents, labels = (
        read_corpus(spark, large_sample_dir, t) for t in ("documents", "labels")
    )
    examples = collect_examples(
        documents, labels.filter("doc_id % 4 != 0"), grade="toxic"
    )
    scored = SeverityModel.fit(examples.split_top_grade()).score(
        documents.filter("doc_id % 4 = 0")
    )
    ground_truth = labels.selectExpr("doc_id", "toxic = 1 AS truth")
    confusion = row_multiset(scored.join(ground_truth, "doc_id"), ["truth", "toxic"])
    assert confusion[True, True] >= 0.95 * (
        confusion[True, True] + confusion[True, False]
    )
    assert confusion[False, True] <= 0.005 * confusion[False, False]
