import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import row_multiset, edge_case_documents, generate_text
from tidemark.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tidemark.llm.patricia import NODE_BYTES, Entry, PatriciaTrie, merge_entries

STRINGS = st.lists(st.text("ab\x00", max_size=6).map(str.encode), max_size=40)


@given(STRINGS, st.sampled_from([0, 2000, 10**9]))
def test_two_pass_merge_deduplicates_for_any_memory_budget(strings, budget):
    entries = [
        Entry(len(content) % 3, content, n, 1) for n, content in enumerate(strings)
    ]
    spilled = sorted(merge_entries(entries, budget), key=lambda entry: entry.subtree)
    assert sorted(entry[1:] for entry in merge_entries(spilled, budget)) == [
        (text, strings.index(text), strings.count(text))
        for text in sorted(set(strings))
    ]


def test_common_prefix_is_stored_once():
    trie = PatriciaTrie()
    for suffix in (b"a", b"b", b"a"):
        trie.insert(Entry(0, b"x" * 10_000 + suffix, None, 1))
    assert trie.size == 10_002 + 3 * NODE_BYTES


def test_full_trie_spills_before_input_is_exhausted():
    entries = (Entry(n % 7, b"%1000d" % n, n, 1) for n in range(1000))
    next(merge_entries(entries, budget=10_000))
    assert next(entries).smallest < 20


@pytest.mark.parametrize(
    ("keep", "ignore_case", "trie_bytes"),
    [("largest", True, 2**20), ("smallest", False, 0)],
)
def test_exact_duplicates_match_reference(
    corpus, no_broadcast, keep, ignore_case, trie_bytes
):
    texts = (
        ["hot"] * 60
        + [generate_text(20, seed=n % 30) for n in range(50)]
        + ["HOT", "hot ", "é", "É"]
    )
    rows = [*enumerate(texts), (None, "hot"), *edge_case_documents()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = (text or "").encode()
        groups[content.lower() if ignore_case else content].append(doc_id)

    expected = Counter()
    for content, ids in groups.items():
        keep_id = (max if keep == "largest" else min)(set(ids) - {None}, default=None)
        digest = hashlib.sha256(content).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    assert (
        row_multiset(exact_duplicates(corpus(rows), keep, ignore_case, trie_bytes))
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_one_complete_row_per_text(corpus, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    documents = corpus([*rows, (3, None), (4, "")])
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert row_multiset(deduplicated, ["doc_id", "text"]) == Counter(
        [(1, "a"), (2, "b"), (None, "c"), (3, None)]
    )
    assert set(row_multiset(deduplicated, ["row", "odd.name"])) == {("row", "odd.name")}


def test_invalid_utf8_is_treated_as_replacement_character(frames):
    # The texts are corrupted on purpose.
    rows = [
        (1, b"a\xff"),
        (2, b"a\xfe"),
        (3, "a\N{REPLACEMENT CHARACTER}".encode()),
        (4, b"a"),
    ]
    result = exact_duplicates(frames.of("doc_id long, text binary", rows))
    assert row_multiset(result, ["doc_id", "keep_id"]) == Counter(
        [(1, 1), (2, 1), (3, 1), (4, 4)]
    )


def test_empty_input_returns_no_rows(corpus):
    assert exact_duplicates(corpus([])).isEmpty()
