"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

Record = dict[str, Any]


def records(df: DataFrame) -> list[Record]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [
        tuple(record.values()) for record in records(df.select(*columns).sort(*columns))
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def only(df: DataFrame) -> Record:
    """Return the only row of a DataFrame, raising an error unless there is exactly one."""
    (record,) = records(df)
    return record


def executed_plan(df: DataFrame) -> str:
    """Return the final physical plan, running the query first if AQE has not finalized it."""
    plan = df._jdf.queryExecution().executedPlan()
    if "isFinalPlan=false" in plan.toString():
        df.toArrow()
    return plan.toString().partition("== Initial Plan ==")[0]


def run_sql(query: str, data_dir: str) -> list[Record]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same(actual: list[Record], expected: list[Record]) -> None:
    """Assert that rows match in any order: floats within 1e-9 tolerance, other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_exact_fields), sorted(expected, key=_exact_fields)
    ):
        assert _matches(got, wanted), f"got {got}\nexpected {wanted}"


def _exact_fields(record: Record) -> list[tuple]:
    fields = (
        value
        for _, value in sorted(record.items())
        if not isinstance(value, float | list)
    )
    return [
        (
            type(value).__name__,
            value.timestamp() if isinstance(value, datetime) else value,
        )
        for value in fields
        if value is not None
    ]


def _matches(got: Any, wanted: Any) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _matches(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_matches, got, wanted))
    return False
