from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import executed_plan, records
from tests.llm.texts import (
    row_multiset,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)
from tidemark.llm import substring_dedup
from tidemark.llm.arrays import hash_pairs
from tidemark.llm.recompression import AnchoredWindows, anchor_windows
from tidemark.llm.substring_dedup import remove_repeated_substrings

RUNS = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from([1, 1, 1, 2, 9])), max_size=60
)


def expand_runs(runs):
    return [word for word, run_length in runs for _ in range(run_length)]


def reference_substring_dedup(rows, window):
    tokenized = [(text or "").encode().split() for _, text in rows]
    ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams):
        duplicate_starts = (
            start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        )
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), kept_text.decode()


@given(RUNS, RUNS, RUNS, st.sampled_from([1, 2, 5, 12, 35]), st.integers(0, 99))
def test_equal_windows_have_equal_anchors_in_any_context(
    outer, passage, separator, window, salt
):
    word_ids = np.array(
        expand_runs([*outer, *passage, *separator, *passage, *outer]), np.uint64
    )
    hashes = hash_pairs(word_ids, np.uint64(salt))
    starts = np.arange(max(len(hashes) - window + 1, 0))
    if len(starts):
        anchors = {}
        for start, anchor_hash, position in zip(
            starts, *anchor_windows(hashes, starts, window)
        ):
            anchor = (anchor_hash, position - start)
            assert 0 <= position - start < window
            assert (
                anchors.setdefault(hashes[start : start + window].tobytes(), anchor)
                == anchor
            )


def test_anchors_are_sparse_and_rarely_collide():
    ids = np.uint64([int(word[1:]) for word in generate_text(50_000, seed=1).split()])
    anchor_hashes, positions = anchor_windows(
        hash_pairs(ids, ids), np.arange(len(ids) - 34), 35
    )
    assert len(set(positions)) < len(ids) / 6
    assert len(set(anchor_hashes)) > 0.99 * len(set(positions))


@given(RUNS, RUNS, st.sampled_from([1, 2, 5, 12, 35]), st.sampled_from([2, 50, 1000]))
def test_span_symbols_match_iff_words_match(passage, separator, window, gap):
    hashes = hash_pairs(
        np.array(expand_runs([*passage, *separator, *passage]), np.uint64), np.uint64(1)
    )
    starts = np.arange(max(len(hashes) - window + 1, 0))
    if len(starts := starts[starts // gap % 2 == 0]):
        windows = AnchoredWindows(hashes, starts, window)
        indices = np.arange(len(starts))
        for first, last in (windows.spans(), (indices, indices)):
            texts = [
                hashes[a : b + window].tobytes()
                for a, b in zip(starts[first], starts[last])
            ]
            symbols = windows.grown(first, last).tolist()
            assert len(set(texts)) == len(set(symbols)) == len(set(zip(texts, symbols)))


@pytest.mark.parametrize("window", [35, 8, 1])
def test_nested_duplicates_are_removed_at_exact_word_boundaries(corpus, window):
    source = generate_text(3000, seed=5).split()
    rng = np.random.default_rng(window)
    spans = zip(
        rng.integers(0, 2900, 60), rng.integers(max(window - 2, 1), window + 20, 60)
    )
    excerpts = (
        f"a{n} {' '.join(source[a : a + size])} b{n}"
        for n, (a, size) in enumerate(spans)
    )
    rows = list(enumerate([" ".join(source), " ".join(source[:1500]), *excerpts]))
    result = remove_repeated_substrings(corpus(rows), window).drop("removed")
    assert row_multiset(result) == Counter(reference_substring_dedup(rows, window))


def test_only_edges_of_long_duplicates_are_compared_per_window(corpus, monkeypatch):
    original = substring_dedup._differing
    mismatches = []

    def record_mismatches(spans):
        mismatches.append(original(spans))
        return mismatches[0]

    monkeypatch.setattr(substring_dedup, "_differing", record_mismatches)
    shared = generate_text(5000, seed=1)
    rows = [
        (
            n,
            f"{generate_text(50, seed=10 + n)} {shared} {generate_text(50, seed=30 + n)}",
        )
        for n in range(5)
    ]
    assert {
        row.n_removed for row in remove_repeated_substrings(corpus(rows)).collect()
    } <= {5000, 5001, 5002}
    for row in mismatches[0].collect():
        assert sum(span.stop - span.start for span in row.spans) <= 4 * 35


@pytest.mark.parametrize("window", [35, 3])
def test_dedup_matches_brute_force_reference(corpus, no_broadcast, window):
    shared = generate_text(90, seed=1)
    below_window = generate_text(34, seed=2)
    at_window = generate_text(35, seed=3)
    texts = [
        *(
            f"{generate_text(40, seed=10 + n)}\n{shared}  {generate_text(n, seed=40 + n)}"
            for n in range(20)
        ),
        *(
            f"before{n} {part} after{n}"
            for part in (below_window, at_window)
            for n in range(2)
        ),
        *(generate_text(400, seed=70 + n, vocabulary=3) for n in range(3)),
        apply_random_edits(shared, 1, seed=1),
        shared.upper(),
        f"{generate_text(50, seed=4)} between {generate_text(50, seed=4)}",
        "same " * 35,
        "run " * 36,
        "tick tock " * 30,
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result = remove_repeated_substrings(corpus(rows), window).drop("removed")
    assert row_multiset(result) == Counter(reference_substring_dedup(rows, window))


def test_removed_spans_are_word_ranges(corpus):
    (result,) = records(
        remove_repeated_substrings(corpus([(1, "a b c x y a b c z")]), window=2)
    )
    assert result["kept_text"] == "x y z"
    assert result["removed"] == [{"start": 0, "stop": 3}, {"start": 5, "stop": 8}]


def test_documents_are_scanned_once(spark, sample_dir, no_broadcast):
    plan = executed_plan(
        remove_repeated_substrings(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    )
    assert plan.count("FileScan") == 1


def test_empty_input_returns_empty_output(corpus):
    assert remove_repeated_substrings(corpus([])).isEmpty()
