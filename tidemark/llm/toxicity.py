"""Document toxicity scoring using ordinal regression on term frequencies.

A term is a case-insensitive run of letters and digits. Its feature is the square root of its
frequency as a percentage of the text, so varied abuse weighs more than one repeated word, and an
isolated word in a long text has little effect.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.llm.arrays import offsets
from tidemark.llm.ordinal import CumulativeLink, SparseMatrix, fit_cumulative_link
from tidemark.llm.rows import doc_id, text
from tidemark.llm.words import Words, slice_batches, split_terms, text_slices

# Added to each text's length so that a single word cannot dominate the score of a very short text.
LENGTH_PRIOR = 20
# Critical value of the G-test with one degree of freedom at p = 0.001.
G_TEST_THRESHOLD = 10.83
# A term is abusive if at least this fraction of the labelled texts containing it are toxic.
ABUSIVE_SHARE = 0.8


@dataclass(frozen=True)
class Examples:
    """Labelled texts as ``features`` over sorted ``terms``. Grade 0 is clean; higher is worse."""

    terms: np.ndarray
    features: SparseMatrix
    grades: np.ndarray

    def split_top_grade(self) -> Self:
        """Increment the grade of top-grade texts whose abuse score is above that grade's median.

        This converts binary clean/toxic labels into clean, mild and severe.
        """
        is_top = (self.grades == self.grades.max(initial=0)) & (self.grades > 0)
        if not is_top.any():
            return self
        term_presence = replace(
            self.features, values=np.ones(len(self.features.values))
        )
        is_abusive = (
            term_presence.transposed_times((self.grades > 0) - ABUSIVE_SHARE) >= 0
        )
        scores = self.features.times(is_abusive)
        return replace(
            self, grades=self.grades + (is_top & (scores > np.median(scores[is_top])))
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with weights for the sorted ``terms``, shared across all grade thresholds."""

    terms: np.ndarray
    link: CumulativeLink

    @classmethod
    def fit(cls, examples: Examples, ridge: float = 0.01) -> Self:
        """Fit a model to ``examples``. If they all have one grade, it always predicts that."""
        return cls(
            examples.terms,
            fit_cumulative_link(examples.features, examples.grades, ridge),
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score each row's full text. Null or empty texts are treated as having no known terms.

        The result has ``doc_id``, ``toxic`` (whether ``toxic_probability``, P(grade > 0), is at
        least ``threshold``), ``expected_severity`` and the most probable ``grade``, the lower one
        on a tie. Each text, however long, is held fully in memory by the task that reads it.
        """
        scored = documents.select(doc_id(), self._assessment().alias("assessment"))
        is_toxic = F.col("assessment.toxic_probability") >= threshold
        return scored.select("doc_id", is_toxic.alias("toxic"), "assessment.*")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out rows that ``score`` classifies as toxic, preserving all columns."""
        return documents.where(self._assessment()["toxic_probability"] < threshold)

    def _assessment(self) -> Column:
        terms, link = self.terms, self.link

        @F.arrow_udf("toxic_probability double, expected_severity double, grade int")
        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = (
                _build_features(split_terms(texts[rows]), terms)
                for rows in text_slices(texts)
            )
            probabilities = np.concatenate(
                [link.probabilities(features) for features in chunks]
            )
            columns = {
                "toxic_probability": probabilities[:, link.grades > 0].sum(axis=1),
                "expected_severity": probabilities @ link.grades,
                "grade": link.grades[probabilities.argmax(axis=1)].astype(np.int32),
            }
            return pa.record_batch(columns).to_struct_array()

        return score_texts(text())


def collect_examples(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    sample_size: int = 20_000,
    sample_cells: int = 5_000_000,
) -> Examples:
    """Collect features for up to ``sample_size`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and the integer column ``grade``. Rows with a null in either are
    ignored, and conflicting labels for an id or text resolve to the highest grade. Texts are
    deduplicated. The features are all terms significantly associated with toxic texts. If the
    feature matrix would exceed ``sample_cells`` nonzero entries, fewer documents are sampled, which
    bounds the data collected to the driver.
    """
    sampled_labels = (
        labels.select(doc_id(), F.col(grade).cast("long").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    sample = checkpoint(
        documents.select(doc_id(), text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade"))
    )
    n_toxic, n_texts = sample.agg(F.count_if(F.col("grade") > 0), F.count("*")).first()
    terms = _select_toxic_terms(sample, n_toxic, n_texts)

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = _build_features(split_terms(batch["text"]), terms)
            bounds = offsets(np.bincount(matrix.rows, minlength=len(batch)))
            cells = pa.record_batch({"term": matrix.columns, "value": matrix.values})
            cells_by_row = pa.ListArray.from_arrays(bounds, cells.to_struct_array())
            yield batch.select(["doc_id", "grade"]).append_column("cells", cells_by_row)

    schema = "doc_id long, grade long, cells array<struct<term long, value double>>"
    table = _limit_by_cells(
        checkpoint(sample.mapInArrow(featurize, schema)), sample_cells
    ).sort_by("doc_id")
    cells = table["cells"].combine_chunks()
    row_indices = cells.value_parent_indices().to_numpy()
    column_indices, values = (field.to_numpy() for field in cells.flatten().flatten())
    features = SparseMatrix(
        row_indices, column_indices, values, (len(table), len(terms))
    )
    return Examples(terms, features, table["grade"].to_numpy())


def _limit_by_cells(features: DataFrame, limit: int) -> pa.Table:
    """Collect the documents whose cumulative cell count, in id hash order, is within ``limit``."""
    id_hash = F.xxhash64("doc_id").alias("lot")
    sizes = (
        features.select(id_hash, F.size("cells").alias("size")).toArrow().sort_by("lot")
    )
    over_limit = sizes["lot"].to_numpy()[np.cumsum(sizes["size"].to_numpy()) > limit]
    return (
        features.where(id_hash < int(over_limit[0])) if len(over_limit) else features
    ).toArrow()


def _select_toxic_terms(sample: DataFrame, n_toxic: int, n_texts: int) -> np.ndarray:
    """Return the sorted hashes of terms overrepresented in toxic texts according to a G-test."""
    if n_toxic in (0, n_texts):
        return np.empty(0, np.uint64)

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_terms(batch["text"])
            terms = pd.unique(words.hashes)
            features = _build_features(words, terms)
            is_toxic = batch["grade"].to_numpy()[features.rows] > 0
            columns_by_class = features.columns[is_toxic], features.columns[~is_toxic]
            counts = (
                np.bincount(columns, minlength=len(terms))
                for columns in columns_by_class
            )
            yield pa.record_batch(
                [terms.view(np.int64), *counts], ["term", "toxic", "clean"]
            )

    def compute_llr(toxic: Column, clean: Column) -> Column:
        """Return the log-likelihood ratio of these counts against the sample's class balance."""
        classes = ((toxic, n_toxic / n_texts), (clean, 1 - n_toxic / n_texts))
        return sum(
            F.when(
                count > 0, count * F.log(count / ((toxic + clean) * prior))
            ).otherwise(0)
            for count, prior in classes
        )

    toxic = F.col("toxic")
    clean = F.col("clean")
    n_clean = n_texts - n_toxic
    g_statistic = 2 * (
        compute_llr(toxic, clean) + compute_llr(n_toxic - toxic, n_clean - clean)
    )
    significant_terms = (
        sample.mapInArrow(
            count_document_frequencies, "term long, toxic long, clean long"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where((toxic * n_clean > clean * n_toxic) & (g_statistic >= G_TEST_THRESHOLD))
    )
    return np.sort(
        significant_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _build_features(words: Words, terms: np.ndarray) -> SparseMatrix:
    columns = pd.Index(terms).get_indexer(words.hashes)
    indices = np.flatnonzero(columns >= 0)
    cells, counts = np.unique(
        words.text_at(indices) << 32 | columns[indices], return_counts=True
    )
    rows, columns = np.divmod(cells, 2**32)
    values = np.sqrt(100 * counts / (words.counts()[rows] + LENGTH_PRIOR))
    return SparseMatrix(rows, columns, values, (len(words.bounds) - 1, len(terms)))
