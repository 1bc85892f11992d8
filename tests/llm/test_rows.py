from tests.compare import values
from tidemark.llm import rows


def test_saturated_bloom_filter_drops_only_excluded_rows(
    corpus, no_broadcast, monkeypatch
):
    monkeypatch.setattr(rows, "MAX_FILTER_WORDS", 8)
    documents = corpus((n, "same") for n in range(1000))
    remaining = rows.exclude_documents(
        documents, documents.filter("doc_id % 4 = 0").select(*rows.row_key())
    )
    assert remaining.columns == documents.columns
    assert values(remaining, "doc_id") == [n for n in range(1000) if n % 4]
