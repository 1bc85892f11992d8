"""Tests for the built-in queries on the sample corpus."""

import zlib

import duckdb
import pytest

from tests.compare import assert_same, records, values
from tests.llm.texts import edge_case_documents
from tidemark.llm import queries, queries_sql
from tidemark.llm.inputs import read_corpus

STATEMENTS = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.filter_interaction_audit: queries_sql.FILTER_PERMUTATIONS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, corpus_dir, query):
    for data_dir in (sample_dir, corpus_dir(documents=edge_case_documents())):
        with duckdb.connect() as connection:
            for table in ("documents", "labels"):
                connection.register(
                    table, read_corpus(spark, data_dir, table).toArrow()
                )
            expected = connection.sql(STATEMENTS[query]).to_arrow_table().to_pylist()
        assert_same(records(query(spark, data_dir)), expected)


def test_shard_assignments_include_sizes_and_checksums(spark, corpus_dir):
    shards = queries.jump_hash_shards(
        spark, corpus_dir(documents=[(1, "é"), (2, None)])
    )
    assert shards.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,"
        "shard:int,slot:bigint,grown_shard:int>"
    )
    assert values(shards, "size", "text_crc32") == [
        (16, 0),
        (18, zlib.crc32("é".encode())),
    ]


def test_held_out_documents_are_excluded_from_training(spark, corpus_dir):
    documents = [(n, f"word{n}") for n in range(30)] + [(None, None)]
    held_out_ids = {n for n in range(30) if zlib.crc32(str(n).encode()) % 7 == 2}
    scores = records(
        queries.language_model_scores(spark, corpus_dir(documents=documents))
    )
    assert {row["doc_id"] for row in scores if row["held_out"]} == held_out_ids
    assert {
        row["doc_id"] for row in scores if row["n_known"] < row["n_tokens"]
    } == held_out_ids
    assert {row["train_tokens"] for row in scores} == {2 * (30 - len(held_out_ids)) + 1}


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.upper()
        for text in values(read_corpus(spark, sample_dir, "benchmark"), "text")
    ]
    documents = values(read_corpus(spark, sample_dir), "doc_id", "text")
    contaminated_ids = [
        doc_id
        for doc_id, text in documents
        if any(item in text.upper() for item in items)
    ]
    flags = queries.benchmark_decontamination(spark, sample_dir)
    assert (
        contaminated_ids
        and values(flags.filter("contaminated"), "doc_id") == contaminated_ids
    )


def test_fixed_and_variable_packing_have_equal_token_counts(spark, sample_dir):
    sequences = queries.packed_token_ids(spark, sample_dir)
    plan = queries.variable_best_fit_packing(spark, sample_dir)
    assert sum(values(sequences, "n_tokens")) == sum(values(plan, "size")) > 0
