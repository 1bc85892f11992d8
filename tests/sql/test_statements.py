import re
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, executed_plan, only, records
from tests.rows import ALICE, MAX_AMOUNT, MIN_POSITIVE_AMOUNT, TICK, day
from tidemark.functions import addresses, amounts, growth, periods
from tidemark.operators import moves
from tidemark.plans.defaults import NOW
from tidemark.sources.inputs import read_input
from tidemark.sql import STATEMENTS, register_sql_functions, run_statement

SIZES = [
    "0",
    MIN_POSITIVE_AMOUNT,
    "0.02",
    "0.7",
    "0.77",
    "1",
    "1.00005",
    "1.000049999999999999",
    "2",
    MAX_AMOUNT,
]
AMOUNTS = [None, *(Decimal(sign + size) for size in SIZES for sign in "+-")]
RAW = [
    None,
    "",
    "0",
    "015",
    "-1",
    "1e3",
    "5\n",
    "٣",
    "9" * 19,
    "1" + "0" * 19,
    str(2**256 - 1),
]
ADDRESSES = [
    None,
    "",
    ALICE,
    ALICE.upper(),
    ALICE[2:],
    ALICE[:-1],
    f"{ALICE}\n",
    f" {ALICE}",
]
# The last two instants have the same local time in the session time zone (DST overlap).
TIMESTAMPS = [
    *(datetime(1969, 12, 31, 23, 59, tzinfo=UTC), day(0) - TICK, day(0), day(6.9)),
    *(datetime(2026, 4, 4, hour, 30, tzinfo=UTC) for hour in (13, 14)),
]


def test_sql_functions_match_column_functions(spark, frames):
    register_sql_functions(spark)
    now, before, days, raw, at = map(F.col, ("now", "before", "days", "raw", "at"))
    columns_by_sql = {
        "scale_amount(raw, days)": amounts.scale_amount(raw, days),
        "canonical_address(address)": addresses.canonical_address(F.col("address")),
        "day_bucket(at)": periods.day_bucket(at),
        "week_bucket(at)": periods.week_bucket(at),
        "hours_before(at, 24)": periods.shift_timestamp(at, -periods.DAY),
        "change_percent(now, before)": growth.change_percent(now, before),
        "rounded_change_percent(now, before)": growth.rounded_change_percent(
            now, before
        ),
        "daily_avg_change(now - before, days)": growth.daily_avg_change(
            now - before, days
        ),
        "apy(now, before, days)": growth.apy(now, before, days),
        "moved_beyond(now, before, 10)": growth.moved_beyond(now, before),
        "moved_beyond(now, before, 0.005)": growth.moved_beyond(
            now, before, Fraction(1, 20_000)
        ),
    }
    other_inputs = zip(cycle(RAW), cycle(ADDRESSES), cycle([None, *TIMESTAMPS]))
    numeric_inputs = product(AMOUNTS, AMOUNTS, [0, 1, 19, 255, 256])
    df = frames.of(
        "now decimal(37,18), before decimal(37,18), days int, raw string, address string, "
        "at timestamp",
        ((*numbers, *next(other_inputs)) for numbers in numeric_inputs),
    )
    pairs = (
        F.array(F.expr(sql), column).alias(sql)
        for sql, column in columns_by_sql.items()
    )
    for row in records(df.select("*", *pairs)):
        assert not [sql for sql in columns_by_sql if row[sql][0] != row[sql][1]], row


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("change_24h", moves.change_as_of),
        ("significant_moves", moves.significant_moves),
    ],
)
def test_statement_matches_operator_without_python_udfs(
    request, spark, data, name, operator
):
    snapshots_df = read_input(spark, request.getfixturevalue(data), "balances")
    actual_df = run_statement(
        snapshots_df, STATEMENTS[name], {"now": NOW, "percent": 10}
    )
    expected_df = operator(snapshots_df, NOW)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same(actual_rows := records(actual_df), records(expected_df))
    assert actual_rows and not re.search("Python|Arrow|Join", executed_plan(actual_df))


def test_sql_functions_work_in_filters_aggregations_and_windows(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    statement = """
    SELECT week_bucket(queried_at) AS week, max(scale_amount(raw_balance, decimals)) AS highest
    FROM token_balances WHERE canonical_address(wallet) IS NOT NULL AND queried_at >= :since
    GROUP BY week_bucket(queried_at)
    |> SELECT week, apy(highest, lag(highest) OVER (ORDER BY week), 7) AS apy
    """
    snapshots_df = read_input(spark, sample_dir, "balances")
    weekly_df = run_statement(snapshots_df, statement, {"since": NOW - periods.WEEK})
    assert weekly_df.count() == 2
    assert "GreaterThanOrEqual(queried_at" in executed_plan(weekly_df)


# Synthetic SQL injection attempts passed as parameter values.
@pytest.mark.parametrize(
    "value",
    [
        "' OR '1' = '1",
        "\\'; SELECT 1 --",
        ":other",
        "${spark.app.name}",
        *TIMESTAMPS[-2:],
    ],
)
def test_parameter_values_are_bound_unchanged(frames, value):
    echo_df = run_statement(
        frames.snapshots([]), "SELECT :own AS echo", {"own": value, "other": 1}
    )
    assert only(echo_df)["echo"] == value


@pytest.mark.parametrize(
    "parameters", [None, {"other": 1}, {"now": datetime(2026, 1, 1)}]
)
def test_rejects_missing_parameter_or_naive_datetime(frames, parameters):
    with pytest.raises(ValueError, match="needs the parameter now|no time zone"):
        run_statement(frames.snapshots([]), STATEMENTS["change_24h"], parameters)
