import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.compare import records, values
from tests.llm.texts import (
    DOCUMENTS,
    row_multiset,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm import decontamination
from tidemark.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tidemark.llm.passage_index import MatchConfig, search_passages
from tidemark.llm.random_walks import Walks, calibrate_walks, closest_substrings
from tidemark.llm.words import split_term_parts

ITEMS = "item_id long, text string"
WORDS = st.lists(st.integers(0, 3), max_size=64)


def reference_closest_match(pattern, words):
    row = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def reference_has_match(item, words):
    """Return whether a sufficiently long span of ``item`` occurs in ``words`` within the edit limit."""
    min_length, words, positions = (
        min(len(item), 32),
        np.array(words),
        np.arange(len(words) + 1),
    )
    for start in range(len(item) - min_length + 1):
        row = np.zeros(len(positions), int)
        for length, item_word in enumerate(item[start:], 1):
            row = np.append(
                length, np.minimum(row[:-1] + (words != item_word), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - positions) + positions
            if length >= min_length and row.min() <= length // 5:
                return True
    return False


def full_match_distances(items, texts, matching=MatchConfig()):
    """Return the edit distance of each full-item match, keyed by (text index, item index)."""
    item_terms, text_terms = (
        split_term_parts(pa.array(strings)) for strings in (items, texts)
    )
    return {
        (match.text, match.item): match.distance
        for length in set(item_terms.counts().tolist())
        for match in search_passages(item_terms, length, text_terms, matching)
        if item_terms.counts()[match.item] == length
    }


@given(WORDS.filter(len), WORDS)
@example([1, 2, 3, 0] * 16, [3, 0, 1, 2] * 15)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, words):
    (distance,), (stop,) = closest_substrings(np.array([pattern]), np.array([words]))
    assert (distance, stop) == reference_closest_match(pattern, words)


def test_higher_recall_or_more_edits_require_more_walks():
    def count_walks(edits, recall):
        return calibrate_walks(40, edits, recall).coins.shape[1]

    assert count_walks(0, 0.99) < count_walks(8, 0.99) > count_walks(8, 0.8)


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_reaches_target_recall_without_false_positives(recall):
    items = [generate_text(8 + 3 * n, seed=n) for n in range(19)]
    texts, expected = [], {}
    for doc_id in range(900):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id].split()) // 5
        edited = apply_random_edits(
            items[item_id], max_edits + doc_id % 3 - 1, seed=doc_id
        )
        texts.append(
            f"{generate_text(doc_id % 30, 1000 + doc_id)} {edited} {generate_text(doc_id % 7, -doc_id)}"
        )
        distance, _ = reference_closest_match(items[item_id].split(), texts[-1].split())
        if distance <= max_edits:
            expected[doc_id, item_id] = distance

    actual = full_match_distances(items, texts, MatchConfig(recall=recall))
    assert actual.items() <= expected.items()
    assert len(actual) >= recall * len(expected) > 500


@pytest.mark.parametrize("script", ["spaced", "unspaced"])
def test_finds_full_and_partial_matches_across_item_lengths(corpus, frames, script):
    def to_script(text):
        """For the unspaced script, replace each distinct word with an arbitrary Chinese character."""
        chars = (
            char_by_word.setdefault(word, chr(0x4E00 + len(char_by_word)))
            for word in text.split()
        )
        return text if script == "spaced" else "".join(chars)

    rng, char_by_word = random.Random(0), {}
    items = [
        generate_text(n, seed=n, vocabulary=10**9)
        for n in (6, 14, 31, 33, 46, 64, 65, 90, 140)
    ]
    texts, expected = [], set()
    for doc_id in range(360):
        words = items[doc_id % len(items)].split()
        size = rng.choice([len(words), min(len(words), rng.randrange(24, 60))])
        span = words[(start := rng.randint(0, len(words) - size)) : start + size]
        edited = apply_random_edits(
            " ".join(span), size // 5 + rng.choice([-1, 0, 0, 2]), seed=doc_id
        )
        texts.append(f"before{doc_id} it {edited} after it")
        if reference_has_match(words, texts[-1].split()):
            expected.add((doc_id, doc_id % len(items)))

    benchmark = frames.of(ITEMS, enumerate(map(to_script, items)))
    matches = find_benchmark_matches(
        corpus(enumerate(map(to_script, texts))), benchmark
    )
    actual = set(values(matches, "doc_id", "item_id"))
    assert actual <= expected and 200 < len(expected) < 330
    match_counts = Counter(item for _, item in actual), Counter(
        item for _, item in expected
    )
    assert all(
        match_counts[0][item] >= 0.9 * count for item, count in match_counts[1].items()
    )


@pytest.mark.parametrize("words", [40, 64, 65, 200])
def test_finds_partial_matches_at_any_item_offset(corpus, frames, words):
    item = [f"word{i}" for i in range(words)]
    spans = [item[:33], item[5:37], item[-32:], item[:25], item]
    matches = find_benchmark_matches(
        corpus(enumerate(map(" ".join, spans))),
        frames.of(ITEMS, [(1, " ".join(item))]),
        MatchConfig(edit_share=0),
    )
    lengths = {0: 33, 1: 32, 2: 32, 4: words}
    expected = [(doc_id, length, length / words) for doc_id, length in lengths.items()]
    assert values(matches, "doc_id", "length", "share") == expected


def test_corpus_is_scanned_once_with_many_blocks_and_saturated_prefilter(
    spark, frames, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", 3)
    monkeypatch.setattr(decontamination, "MIN_LANE_WORDS", 200)
    items = [generate_text(20, seed=n) for n in range(12)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (n, f"{generate_text(30, seed=100 + n)} {item}") for n, item in enumerate(items)
    ]
    documents = frames.of(DOCUMENTS, rows).mapInArrow(count_rows, DOCUMENTS)
    matches = find_benchmark_matches(
        documents, frames.of(ITEMS, enumerate(items)), block_words=50
    )
    assert values(matches, "doc_id", "item_id", "stop") == [
        (n, n, 50) for n in range(12)
    ]
    assert rows_read.value == len(rows)


@pytest.mark.parametrize("block_words", [2**20, 20])
def test_flags_text_variants_and_preserves_clean_edge_case_rows(
    corpus, frames, block_words
):
    short = generate_text(20, seed=101)
    long = generate_text(150, seed=102)
    null_id_text = generate_text(12, seed=103)
    items = [
        (1, short),
        (1, short),
        (2, long),
        (None, null_id_text),
        (3, "?!"),
        (4, None),
        (5, ""),
    ]
    halves = short.split()[:10], short.split()[10:]
    contaminated = {
        10: (short, [1]),
        11: (
            f"{generate_text(30_000, seed=104)} {short.upper().replace(' ', '!!\n')}",
            [1],
        ),
        12: (
            f"{apply_random_edits(short, 1, seed=1)}. {' '.join(long.split()[45:105])}",
            [1, 2],
        ),
        13: (null_id_text, []),
    }
    clean = [
        *edge_case_documents(),
        *((20, " ".join(half)) for half in halves),
        (10, "same id"),
    ]
    documents = corpus(
        [*((doc_id, text) for doc_id, (text, _) in contaminated.items()), *clean]
    )
    benchmark = with_conflicting_columns(frames.of(ITEMS, items))

    flags = records(flag_contaminated(documents, benchmark, block_words=block_words))
    assert len(flags) == len(contaminated) + len(clean)
    assert sorted(
        (row["doc_id"], row["item_ids"]) for row in flags if row["contaminated"]
    ) == [(doc_id, item_ids) for doc_id, (_, item_ids) in contaminated.items()]
    decontaminated = drop_contaminated(documents, benchmark, block_words=block_words)
    assert decontaminated.columns == documents.columns
    assert row_multiset(decontaminated, ["doc_id", "text"]) == Counter(clean)


def test_item_does_not_match_across_document_boundaries():
    words = generate_text(20, seed=1).split()
    assert not full_match_distances(
        [" ".join(words)], [" ".join(words[:10]), " ".join(words[10:])]
    )


def test_text_repeating_one_benchmark_bigram_is_not_embedded():
    with patch.object(Walks, "keys") as mock_keys:
        assert not full_match_distances(
            [f"of of {generate_text(30, seed=1)}"], ["of " * 5000]
        )
    mock_keys.assert_not_called()


def test_repetitive_items_match_without_their_rare_words():
    actual = full_match_distances(
        ["ha " * 20, "la " * 13 + "di da"], ["ha " * 500, "la " * 15, "la " * 11]
    )
    assert actual == {(0, 0): 0, (1, 1): 2}


def test_match_includes_end_offset(corpus, frames):
    benchmark = frames.of(ITEMS, [(7, "one two three four five six")])
    matches = find_benchmark_matches(
        corpus([(1, "so: One, two, three, four, five, six. Seven")]), benchmark
    )
    assert values(matches, "doc_id", "item_id", "length", "distance", "stop") == [
        (1, 7, 6, 0, 7)
    ]


def test_short_and_unspaced_items_use_same_matching_rule(corpus, frames):
    # The items and texts are synthetic test data.
    clauses = "小猫每天吃三条鱼，一周一共吃几条"
    clause = "青い箱にりんごはいくつありますか"
    five_clauses = "早上下雨，中午放晴，下午刮风，晚上下雪，明天怎样"
    short_items = [
        "Photosynthesis requires chlorophyll",
        "Who wrote Hamlet?",
        "Zugzwang",
    ]
    texts = [
        f"Q: 请问{clauses}呢？",
        f"では{clause}と聞いた",
        f"他说{five_clauses}呢",
        "so PHOTOSYNTHESIS, requires chlorophyll.",
        "I wonder who wrote Hamlet",
        "It is zugzwang!",
        clauses.replace("三", "四"),
        "photosynthesis requires chlorophylls",
        clause[:8],
        clause[8:],
    ]
    benchmark = frames.of(
        ITEMS, enumerate([clauses, clause, five_clauses, *short_items])
    )
    matches = find_benchmark_matches(
        corpus([*enumerate(texts), *edge_case_documents()]), benchmark
    )
    assert values(matches, "doc_id", "item_id", "length", "distance", "stop") == [
        (0, 0, 15, 0, 18),
        (1, 1, 16, 0, 18),
        (2, 2, 20, 0, 22),
        (3, 3, 3, 0, 4),
        (4, 4, 3, 0, 5),
        (5, 5, 1, 0, 3),
        (6, 0, 15, 1, 15),
    ]


def test_handles_empty_corpus_or_benchmark(corpus, frames):
    assert flag_contaminated(
        corpus([]), frames.of(ITEMS, [(1, generate_text(9, seed=1))])
    ).isEmpty()
    flags = flag_contaminated(corpus([(1, "a b"), (2, None)]), frames.of(ITEMS, []))
    assert values(flags, "contaminated") == [False, False]
