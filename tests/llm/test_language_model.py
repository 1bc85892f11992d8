import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same, executed_plan, records, values
from tests.llm.texts import edge_case_documents, generate_text
from tidemark.llm import language_model
from tidemark.llm.arrays import ranked
from tidemark.llm.language_model import train_suffix_tree
from tidemark.llm.parcels import pack_table, unpack_table

END = b""


def transitions(text, depth):
    """Yield each token with its contexts, ordered from empty to longest."""
    tokens = [END, *(text or "").encode().lower().split(), END]
    for position in range(1, len(tokens)):
        lengths = range(min(depth, position) + 1)
        yield tokens[position], [
            tuple(tokens[position - length : position]) for length in lengths
        ]


class ReferenceContextTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, depth, min_share, penalty, min_count=2):
        self.depth = depth
        self.after = defaultdict(Counter)
        for text in texts:
            for token, contexts in transitions(text, depth):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        retained_contexts = [
            context
            for context, counts in self.after.items()
            if self.totals[context] >= max(min_count, min_share * self.totals[()])
            and self.gain(context) > penalty * len(counts)
        ]
        self.states = {
            context[start:]
            for context in retained_contexts
            for start in range(len(context))
        }

    def gain(self, context):
        ratio = self.totals[context[1:]] / self.totals[context]
        parent = self.after[context[1:]]
        return sum(
            n * math.log(ratio * n / parent[t]) for t, n in self.after[context].items()
        )

    def score(self, doc_id, text):
        result = {
            "doc_id": doc_id,
            "n_tokens": 0,
            "n_known": 0,
            "base_score": 0.0,
            "score": 0.0,
        }
        root = self.after[()]
        for token, contexts in transitions(text, self.depth):
            base_prob = prob = (root[token] + 1) / (self.totals[()] + len(root) + 1)
            for state in filter(self.states.__contains__, contexts):
                counts = self.after[state]
                prob = (counts[token] + len(counts) * prob) / (
                    self.totals[state] + len(counts)
                )
            result["n_tokens"] += 1
            result["n_known"] += token in root
            result["base_score"] += math.log10(base_prob)
            result["score"] += math.log10(prob)
        return result


def generate_phrases(count, seed):
    """Generate text in which the word after "then" depends on the word before it."""
    rng = random.Random(seed)
    phrases = ["Up then down", "left then right", "again and again and stop"]
    return " ".join(
        f"{rng.choice(phrases)} {generate_text(2, rng.random(), 30)}"
        for _ in range(count)
    )


@pytest.mark.parametrize("settings", [(3, 1e-4, 2.0), (1, 0.01, 0.5)])
def test_scores_match_reference_model(corpus, configure, settings):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    train_rows = [
        *((n, generate_phrases(30, n)) for n in range(60)),
        *edge_case_documents(),
        (99, "hot " * 50_000),
    ]
    eval_rows = [
        *train_rows,
        (100, generate_phrases(30, 100)),
        (101, "never seen then down"),
    ]
    model = train_suffix_tree(corpus(train_rows), *settings)
    reference = ReferenceContextTree([text for _, text in train_rows], *settings)
    assert model.train_tokens == reference.totals[()]
    assert model.states.retained.sum() == len(reference.states) + 1
    expected = sorted(
        (reference.score(*row) for row in eval_rows), key=lambda row: row["score"]
    )
    assert_same(records(model.score(corpus(eval_rows)).sort("score")), expected)


def test_informative_context_is_retained_regardless_of_corpus_size(corpus):
    train_rows = [(1, "hot " * 400_000), (2, "open sesame"), (3, "open sesame")]
    reference = ReferenceContextTree([text for _, text in train_rows], 3, 0, 2.0)
    assert (b"open",) in reference.states
    scores = train_suffix_tree(corpus(train_rows)).score(corpus([(4, "open sesame")]))
    assert_same(records(scores), [reference.score(4, "open sesame")])


@pytest.mark.parametrize(
    "share, depth, min_count", [(1e-3, 3, 2), (0.02, 4, 1), (1.0, 2, 3)]
)
def test_rare_contexts_are_modelled_like_common_ones(
    corpus, monkeypatch, share, depth, min_count
):
    monkeypatch.setattr(language_model, "COMMON_SHARE", share)
    train_rows = [
        *((n, generate_phrases(30, n)) for n in range(60)),
        *edge_case_documents(),
    ]
    eval_rows = [
        *train_rows,
        (100, generate_phrases(30, 100)),
        (101, generate_text(900, 101)),
        (102, "never seen then"),
    ]
    model = train_suffix_tree(corpus(train_rows), depth, min_count=min_count)
    reference = ReferenceContextTree(
        [text for _, text in train_rows], depth, 0, 2.0, min_count
    )
    assert (
        model.count_states() == len(reference.states) + 1 > len(model.states.retained)
    )
    expected = sorted(
        (reference.score(*row) for row in eval_rows), key=lambda row: row["score"]
    )
    assert_same(records(model.score(corpus(eval_rows)).sort("score")), expected)


def test_scoring_held_out_rows_reuses_training_shuffle(corpus, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_SHARE", 0.02)
    monkeypatch.setattr(language_model, "LISTED_WORDS", 20)
    plans = []
    original_checkpoint = language_model.checkpoint_and_release

    def checkpoint_and_record_plan(df):
        checkpointed = original_checkpoint(df)
        plans.append(executed_plan(df))
        return checkpointed

    rows = [
        *((n, generate_phrases(30, n)) for n in range(60)),
        *edge_case_documents(),
        (99, "cold " * 60_000),
    ]
    documents = corpus(rows)
    model = train_suffix_tree(documents, learn_from=documents.doc_id % 3 != 0)
    monkeypatch.setattr(
        language_model, "checkpoint_and_release", checkpoint_and_record_plan
    )
    reference = ReferenceContextTree(
        [text for n, text in rows if n is not None and n % 3], 3, 0, 2.0
    )
    expected = sorted(
        (reference.score(*row) for row in rows), key=lambda row: row["score"]
    )
    assert_same(records(model.score().sort("score")), expected)
    assert len(plans) == language_model.WAVES and all(
        "ReusedExchange" in plan for plan in plans
    )
    # A context repeated only in held-out text still counts as common, so it is not stored in a branch.
    assert ((model.states.totals == 0) & (model.branching.lengths == 3)).any()


@given(st.lists(st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_pack_table_round_trip(numbers):
    table = np.array([numbers, numbers[::-1]], np.uint64)
    assert unpack_table(pack_table(table)).tolist() == table.tolist()


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_ranks_keys_of_any_magnitude(keys):
    distinct, ranks = ranked(np.array(keys, np.int64))
    assert distinct.tolist() == sorted(set(keys)) and distinct[ranks].tolist() == keys


def test_shards_scale_with_model_size_and_lanes_with_token_volume(corpus, monkeypatch):
    documents = corpus(
        [(n, generate_text(20_000, seed=n)) for n in range(3)] + [(3, "hot " * 30_000)]
    )
    expected = records(train_suffix_tree(documents).score(documents))
    monkeypatch.setattr(language_model, "COUNTS_PER_SHARD", 500)
    monkeypatch.setattr(language_model, "TOKENS_PER_LANE", 100)
    model = train_suffix_tree(documents)
    lanes_per_shard = model.shards.lanes
    assert len(lanes_per_shard) > language_model.MIN_SHARDS
    assert lanes_per_shard.min() > 1 and lanes_per_shard.max() >= 300
    assert_same(records(model.score(documents)), expected)


def test_longer_contexts_predict_held_out_texts_better(corpus):
    training, held_out = (
        corpus((n, generate_phrases(30, n)) for n in ids) for ids in (range(80), [99])
    )
    shallow_scores, deep_scores = (
        train_suffix_tree(training, depth, 1e-3).score(held_out) for depth in (1, 3)
    )
    ((unigram_score, bigram_score),) = values(shallow_scores, "base_score", "score")
    assert unigram_score + 10 < bigram_score < values(deep_scores, "score")[0] - 5


def test_uninformative_contexts_are_pruned(corpus):
    model = train_suffix_tree(
        corpus([(1, generate_text(30_000, seed=1, vocabulary=30))]), min_share=0.01
    )
    assert len(model.states.retained) > 30
    assert model.states.retained.sum() == 1


def test_training_and_scoring_handle_empty_input(corpus):
    model = train_suffix_tree(corpus([]))
    assert model.train_tokens == 0
    assert values(
        model.score(corpus([(1, "a b")])), "n_tokens", "n_known", "score"
    ) == [(3, 0, 0)]
    assert model.score(corpus([])).isEmpty()
