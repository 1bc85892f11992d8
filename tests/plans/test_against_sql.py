"""Compare each built-in query with its DuckDB reference SQL."""

import re
import tomllib
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same, executed_plan, records, run_sql
from tidemark.plans import (
    analytics_sql,
    ingestion_sql,
    maintenance_sql,
    monitoring_sql,
    predictions_sql,
    reports_sql,
)
from tidemark.plans.catalogue import QUERIES

# Queries with columns that SQL cannot reproduce, mapped to (reference SQL, excluded columns).
PARTIAL_SQL_REFERENCES = {
    "ingest_once": (ingestion_sql.INGESTED_SNAPSHOTS, ["id"]),
    "ingest_daemon": (ingestion_sql.INGESTED_SNAPSHOTS, ["id"]),
    "append_batches": (ingestion_sql.APPENDED_SNAPSHOTS, ["id"]),
    "export_balances_json": (maintenance_sql.EXPORTED_VALUES, ["json_line"]),
    "index_store": (maintenance_sql.PROBED_PAIRS, ["rows_fetched"]),
    "wallet_segments": (predictions_sql.MOVE_SHARES, ["segment"]),
    "withdrawal_risk": (predictions_sql.HELD_OUT_FALLS, ["risk"]),
}
SQL_REFERENCES = PARTIAL_SQL_REFERENCES | {
    name: (statement, [])
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
TESTED_ELSEWHERE = {
    "weekly_report_display",
    "daily_report_display",
    "approx_call_latency",
    "approx_active_wallets",
    "money_weighted_return",
    "snapshot_anomaly_scores",
}
LAYOUTS = tomllib.loads(Path(__file__).with_name("layouts.toml").read_text())
STREAMS = {
    name for name, query in QUERIES.items() if "every" in signature(query).parameters
}
SLOW_OPERATORS = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Map each selected query to a future of its rows, executed plan and schema.

    The queries are small, so several run concurrently.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return records(result_df), executed_plan(result_df), result_df.schema

    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(1) as stream_pool, ThreadPoolExecutor(4) as batch_pool:
        return {
            name: (stream_pool if name in STREAMS else batch_pool).submit(
                run_query, name
            )
            for name in names
        }


def test_every_query_has_test_coverage():
    assert SQL_REFERENCES.keys() | TESTED_ELSEWHERE == QUERIES.keys()


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(outcomes, data_dir, empty_dir, name):
    rows, plan, _ = outcomes[name].result()
    statement, excluded_columns = SQL_REFERENCES[name]
    assert rows or data_dir == empty_dir
    actual = [
        {key: row[key] for key in row if key not in excluded_columns} for row in rows
    ]
    assert_same(actual, run_sql(statement, data_dir))
    assert not re.search(SLOW_OPERATORS, plan)


@pytest.mark.parametrize("name", LAYOUTS)
def test_query_has_expected_schema_and_unique_key(outcomes, name):
    def get_column_types(schema):
        return {field.name: field.dataType.simpleString() for field in schema}

    rows, _, schema = outcomes[name].result()
    assert get_column_types(schema) == get_column_types(
        StructType.fromDDL(LAYOUTS[name]["columns"])
    )
    if key_columns := LAYOUTS[name]["key"]:
        assert len(
            {tuple(row[column] for column in key_columns) for row in rows}
        ) == len(rows)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("list_wallets", "wallet", False),
        ("recent_balances", "queried_at", True),
        ("daily_volume", "date", True),
        ("significant_moves", "change_percent", True),
        ("balance_history", "ordinal", False),
    ],
)
def test_listing_queries_return_sorted_rows(
    spark, sample_dir, name, column, descending
):
    actual = [row[column] for row in records(QUERIES[name](spark, sample_dir))]
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("weekly_report_display", reports_sql.WEEKLY_REPORT_TEXTS),
        ("daily_report_display", reports_sql.DAILY_REPORT_TEXTS),
    ],
    ids=["weekly", "daily"],
)
def test_formatted_report_matches_reference_sql(spark, data_dir, name, statement):
    def sort_key(row):
        return row["wallet"], row["symbol"], row.get("day_text")

    def matches_percent(text, number):
        is_close = abs(float(text[:-1]) - number) <= 0.005 + abs(number) * 1e-6
        return is_close and re.fullmatch(r"[+-]?[0-9]+\.[0-9]{2}%", text)

    actual = sorted(records(QUERIES[name](spark, data_dir)), key=sort_key)
    for row, expected in zip(
        actual, sorted(run_sql(statement, data_dir), key=sort_key), strict=True
    ):
        percent = expected.pop("change_percent")
        apy = expected.pop("apy")
        assert matches_percent(row.pop("percent_text"), percent)
        apy_text = row.pop("apy_text")
        assert (
            apy <= 0
            if apy_text == "\N{EM DASH}"
            else matches_percent(apy_text, apy) and percent > 0
        )
        assert row == expected


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(monitoring_sql.SORTED_CALL_LATENCIES, data_dir)
    latencies = {(row["endpoint"], row["method"]): row["latencies"] for row in exact}
    estimates = records(QUERIES["approx_call_latency"](spark, data_dir))

    assert len(estimates) == len(latencies)
    for row in estimates:
        observed = latencies[row["endpoint"], row["method"]]
        assert (row["calls"], row["max_ms"]) == (len(observed), observed[-1])
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            rank = observed.index(row[column])
            assert rank <= (quantile + 0.002) * len(observed)
            assert rank + observed.count(row[column]) >= (quantile - 0.002) * len(
                observed
            )


def test_active_wallet_estimates_are_within_tolerance(spark, data_dir):
    def sort_key(row):
        return row["token_address"], row["date"]

    estimates = sorted(
        records(QUERIES["approx_active_wallets"](spark, data_dir)), key=sort_key
    )
    exact = sorted(run_sql(analytics_sql.EXACT_ACTIVE_WALLETS, data_dir), key=sort_key)

    assert list(map(sort_key, estimates)) == list(map(sort_key, exact))
    for row, expected in zip(estimates, exact):
        for column in ("wallets_1d", "wallets_7d", "wallets_30d"):
            assert row[column] == pytest.approx(expected[column], rel=0.05)
