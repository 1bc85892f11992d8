import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, executed_plan, records, values
from tests.llm.texts import edge_case_documents, generate_text, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.filter_audit import QualityFilters, audit_filters, with_labels

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, documents):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = (
        other_id for other_id, other_text, _ in documents if (other_text or "") == text
    )
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (other_id, doc_id) and other_id < doc_id
            for other_id in same_text_ids
        ),
    }
    return {name for name, failed in failures.items() if failed}


def reference_audit(documents, labels):
    """Compute the expected audit by applying the filters sequentially in every permutation."""
    good_ids = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic == 1} - {None}
    evaluated = [
        (n, lang or "", failed_filters(n, t or "", documents))
        for n, t, lang in documents
    ]
    rows, shapley = [], Counter()
    for part in {part for _, part, _ in evaluated}:
        part_docs = [
            (doc_id, failed) for doc_id, lang, failed in evaluated if lang == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                shapley[part, name] += len(removed)
                rows.append(
                    {
                        "part": part,
                        "filter_order": "".join(order),
                        "step": step,
                        "filter": name,
                        "kept": len(remaining),
                        "removed": len(removed),
                        "redundant": sum(name in failed for _, failed in part_docs)
                        - len(removed),
                        "unique_fails": sum(
                            failed == {name} for _, failed in part_docs
                        ),
                        "good_lost": sum(doc_id in good_ids for doc_id in removed),
                        "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed),
                    }
                )
    return [row | {"shapley": shapley[row["part"], row["filter"]]} for row in rows]


@pytest.fixture(scope="module")
def mixed():
    """Return documents with every combination of failures, and labels with nulls and conflicts."""
    rng, texts = random.Random(0), []
    for mask in range(16):
        words = generate_text(150 if mask & 1 else 260, mask, 9 if mask & 2 else 10**9)
        texts.append(
            (words.upper() if mask & 4 else words) + (" a|b" if mask & 8 else "")
        )
    languages = ["en", "de", "", None]
    documents = [(n, rng.choice(texts), rng.choice(languages)) for n in range(70)]
    documents += [(*row, rng.choice(languages)) for row in edge_case_documents()]
    ids = [None, -7, *range(80)]
    return documents, [
        (rng.choice(ids), *rng.choices([0, 1, None], k=2)) for _ in range(120)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_audit_matches_sequential_filtering(
    spark, corpus_dir, configure, mixed, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    documents, labels = mixed
    audit = queries.filter_interaction_audit(
        spark, corpus_dir(documents=documents, labels=labels)
    )
    assert_same(records(audit), reference_audit(documents, labels))
    assert {dtype for _, dtype in audit.dtypes[3:10]} == {"bigint"}
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", executed_plan(audit))


def test_thresholds_are_exclusive_and_conflicting_columns_are_ignored(frames):
    long_text = " ".join(f"w{n}" for n in range(200))
    texts = [
        long_text,
        long_text[3:],
        "a a b b",
        "a a a",
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "x y $",
    ]
    documents = frames.of(DOCUMENTS, [(n, text, "en") for n, text in enumerate(texts)])
    failures = QualityFilters().failures(with_conflicting_columns(documents))
    assert {name: values(failures.filter(name), "doc_id") for name in "ABCDE"} == {
        "A": [1, 2, 3, 4, 5, 6],
        "B": [3],
        "C": [5],
        "D": [6],
        "E": [],
    }
    labels = with_conflicting_columns(frames.of(LABELS, [(1, 1, None), (1, 0, 0)]))
    assert values(with_labels(failures, labels).filter("good"), "doc_id", "toxic") == [
        (1, False)
    ]


def test_texts_differing_only_in_invalid_bytes_are_not_duplicates(frames):
    # Synthetic texts that are deliberately invalid UTF-8.
    rows = [(1, b"a\xff", None), (2, b"a\xfe", None), (3, b"a\xff", None)]
    documents = frames.of("doc_id long, text binary, lang string", rows)
    assert values(QualityFilters().failures(documents).filter("E"), "doc_id") == [3]


def test_audit_supports_custom_conditions(frames):
    df = frames.of("n int", [(n,) for n in (1, 2, 2, 3, 6, None)])
    failures = {"even": F.col("n") % 2 == 0, "large": F.col("n") > 2}
    audit = audit_filters(
        with_conflicting_columns(df), failures, F.lit("all"), separator=">"
    )
    assert values(audit, *audit.columns[1:]) == [
        ("even>large", 1, 3, 3, 0, 2, 5, "even"),
        ("even>large", 2, 2, 1, 1, 1, 3, "large"),
        ("large>even", 1, 4, 2, 0, 1, 3, "large"),
        ("large>even", 2, 2, 2, 1, 2, 5, "even"),
    ]


def test_empty_corpus_returns_empty_audit(spark, corpus_dir):
    assert queries.filter_interaction_audit(spark, corpus_dir()).isEmpty()


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(spark.range(1), dict.fromkeys("ABCDEFGH", F.lit(True)), F.lit(""))
