from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.compare import values
from tests.llm.texts import row_multiset, edge_case_documents, generate_text
from tidemark.llm.inputs import read_corpus


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, corpus_dir, folder
):
    benchmark_item = generate_text(30, seed=500)
    long_text = generate_text(3000, seed=501)
    clean = [(n, generate_text(80, seed=100 + n), "en", "web", 1) for n in range(40)]
    # "grum" and "snarf" are made-up abusive words.
    toxic = [
        (n, f"{generate_text(80, seed=100 + n)} grum snarf") for n in range(40, 61)
    ]
    injected = [
        (70, "A copy"),
        (71, "a COPY"),
        (72, long_text),
        (73, f"{long_text} end"),
        (74, f"So {benchmark_item}"),
    ]
    data_dir = corpus_dir(
        documents=[*clean, *toxic, *injected, *edge_case_documents()],
        labels=[(n, 1, int(n >= 40)) for n in range(60)],
        benchmark=[(1, benchmark_item)],
    )
    plan = corpus_pipeline.run(spark, data_dir, output=folder)

    before, removed = read_corpus(spark, data_dir), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = spark.read.parquet(f"{folder}/{name}")
        assert after.schema == before.schema
        assert row_multiset(after) <= row_multiset(before)
        removed[name] = Counter(
            row[0] for row in (row_multiset(before) - row_multiset(after)).elements()
        )
        before = after
    assert removed == {
        "toxicity": Counter(range(40, 61)),
        "exact_dedup": Counter([70, -2, None, -7]),
        "simhash_near_dedup": Counter([73, -1]),
        "benchmark_decontamination": Counter([74]),
    }
    assert values(plan.filter("start = 0"), "doc_id") == values(before, "doc_id")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_with_conflicting_columns(
    spark, corpus, corpus_dir, name, stage
):
    documents = corpus(edge_case_documents())
    result = stage(spark, documents, corpus_dir())
    if stage is corpus_pipeline.pack:
        assert values(result.filter("start = 0"), "doc_id") == values(
            documents, "doc_id"
        )
    else:
        expected_dropped = {"exact_dedup": 3, "simhash_near_dedup": 4}.get(name, 0)
        output_rows = row_multiset(result)
        input_rows = row_multiset(documents)
        assert result.columns == documents.columns
        assert (
            output_rows <= input_rows
            and output_rows.total() == input_rows.total() - expected_dropped
        )


@pytest.mark.parametrize("name", ["toxicity", "benchmark_decontamination"])
def test_missing_table_raises(spark, corpus, folder, name):
    with pytest.raises(AnalysisException, match="does not exist"):
        dict(corpus_pipeline.STAGES)[name](spark, corpus([(1, "a")]), folder)


def test_empty_corpus_returns_empty_plan(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir()).isEmpty()
