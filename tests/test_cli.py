import json
from pathlib import Path

import pytest

from tests.compare import values
from tests.rows import ALICE, BOB, GOLD, NODE, day, poll, series, snapshot
from tidemark.cli import main
from tidemark.sources.inputs import table_path
from tidemark.sources.store import BalanceStore

CONFIG = f"""
rpc_url = "{NODE}"
wallets = ["{ALICE}"]

[[tokens]]
label = "Gold"
address = "{GOLD}"
fallback_decimals = 6
"""


@pytest.fixture
def cli(spark, capsys):
    """Provide a helper that runs a command, checks its exit status and returns its output."""

    def run(*arguments, status=0):
        assert main(list(map(str, arguments)), spark) == status
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def data_dir(cli, tmp_path):
    (tmp_path / "config.toml").write_text(CONFIG)
    cli("import-config", tmp_path / "config.toml", "--data", tmp_path / "data")
    return str(tmp_path / "data")


def test_validate_config_exit_status_reflects_invalid_entries(cli, frames, data_dir):
    assert "endpoints: 1 valid, 0 bad" in cli("validate-config", "--data", data_dir)
    frames.deliver(
        table_path(data_dir, "watch_wallets"), "watch_wallets", [(9, "typo")]
    )
    output = cli("validate-config", "--data", data_dir, status=1)
    assert "wallets: 1 valid, 1 bad; bad address in 1, first in entry 9" in output


def test_validate_config_fails_without_valid_entries(cli, tmp_path, folder):
    (tmp_path / "empty.toml").write_text("")
    cli("import-config", tmp_path / "empty.toml", "--data", folder)
    assert "no valid entry" in cli("validate-config", "--data", folder, status=1)


@pytest.mark.parametrize("mode", [[], ["--stream"]], ids=["once", "stream"])
def test_ingested_responses_can_be_queried(cli, frames, data_dir, mode):
    store_path = table_path(data_dir, "balances")
    frames.deliver(table_path(data_dir, "rpc_calls"), "rpc_calls", poll(amount=1234))
    cli("ingest", "--data", data_dir, "--store", store_path, *mode)

    assert "|1.234 " in cli(
        "query", "latest_balances", "--data", data_dir, "--wallet", ALICE
    )
    assert "|1234 " in cli(
        "sql", "SELECT raw_balance FROM token_balances", "--store", store_path
    )


def test_query_validates_options_and_exports_json(cli, frames, data_dir, folder):
    rows = series(1, 2, 4) + series(1, 2, wallet=BOB)
    frames.deliver(table_path(data_dir, "balances"), "balances", rows)
    query_args = ("query", "daily_yield", "--data", data_dir)

    cli(*query_args, "--wallet", ALICE, "--days", 2, "--json", folder)

    (exported,) = (
        file.read_text() for file in Path(folder).glob("*.json") if file.stat().st_size
    )
    assert json.loads(exported)["change"] == "2"
    assert "from 2 to 365" in cli(*query_args, "--days", 1, status=2)
    assert "does not take --weeks" in cli(*query_args, "--weeks", 3, status=2)
    assert "needs the --interval" in cli(
        "query", "health_check", "--data", data_dir, status=2
    )


def test_sql_accepts_typed_parameters(cli, frames, folder):
    frames.deliver(folder, "balances", series(100, 125))
    sql_args = (
        "sql",
        "significant_moves",
        "--store",
        folder,
        "--time",
        f"now={day(1).date()}",
    )
    assert "|25.0 " in cli(*sql_args, "--number", "percent=24.5")
    assert ALICE not in cli(*sql_args, "--number", "percent=25")
    assert "needs the parameter percent" in cli(*sql_args, status=2)
    assert "|a=b|" in cli("sql", "SELECT :x AS x", "--store", folder, "--text", "x=a=b")


def test_store_is_indexed_incrementally_and_published(cli, frames, folder):
    frames.deliver(folder, "balances", series(11, 22, 33) + series(44, wallet=BOB))
    index_args = ("--store", folder, "--output", f"{folder}-indexed")
    cutoff = day(1).isoformat()
    cli("index", *index_args, "--until", cutoff)
    cli("index", *index_args, "--since", cutoff, "--load", "later")
    output = cli(
        "history", ALICE.upper(), "--token", GOLD.upper(), "--store", index_args[-1]
    )
    assert [line.split("|")[-2].strip() for line in output.splitlines()[3:-2]] == [
        "33",
        "22",
        "11",
    ]
    assert "write=" in cli(
        "publish", "--store", index_args[-1], "--output", f"{folder}-reports"
    )


@pytest.mark.parametrize("name", ["list_wallets", "stream_dashboard"])
def test_missing_table_reports_clear_error(cli, folder, name):
    assert "does not exist" in cli("query", name, "--data", folder, status=2)


def test_store_migration_and_maintenance_commands(cli, spark, frames, folder):
    store_args = ("--store", folder)
    legacy_args = ("--legacy", f"{folder}-old")

    def write_legacy_snapshots(*day_offsets):
        rows = [snapshot(day_offset) | {"balance": "1"} for day_offset in day_offsets]
        frames.deliver(legacy_args[1], "legacy_balances", rows)

    assert cli("migrate", "status", *store_args) == "no store\n"
    assert "there is no store" in cli("compact", *store_args, status=2)
    write_legacy_snapshots(0, 5.1, 40)
    cli("migrate", "up", *legacy_args, *store_args)
    assert cli("migrate", "status", *store_args) == "layout version 2\n"
    write_legacy_snapshots(5.2)
    cli("migrate", "merge", *legacy_args, *store_args)
    cli("compact", *store_args)
    assert "repaired 0 rows" in cli("repair-decimals", *store_args)
    assert "removed 1 rows" in cli(
        "downsample", *store_args, "--now", day(40).isoformat()
    )
    assert "removed 1 rows" in cli(
        "purge", *store_args, "--now", day(40).date(), "--days", 38
    )

    assert values(BalanceStore(spark, folder).read(), "queried_at") == [
        day(5.2),
        day(40),
    ]
    assert "snapshot_date=2026-02-02" in cli("obsolete", folder, "--hours", "0")
    assert cli("obsolete", folder) == ""
    cli("migrate", "down", *store_args, "--legacy", f"{folder}-back")
    assert cli("migrate", "status", "--store", f"{folder}-back") == "layout version 1\n"


@pytest.mark.parametrize("interval", ["7m", "90s", "1h30m", "often"])
def test_interval_must_be_clock_aligned(cli, interval):
    with pytest.raises(SystemExit):
        cli("run", "--data", "unused", "--interval", interval)
