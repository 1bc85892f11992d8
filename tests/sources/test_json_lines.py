import gzip
import json
from pathlib import Path

from tests.compare import assert_same, only, records, values
from tests.rows import ALICE, GOLD, MIN_POSITIVE_AMOUNT, TICK, day, snapshot
from tidemark.operators.pages import wallet_pages
from tidemark.sources.json_lines import export_json, read_exported, read_json_lines


def test_exports_snapshot_in_public_format(spark, frames, folder):
    symbol = ' "é\\🎁\n  '
    row = snapshot(day(0) + 120 * TICK, MIN_POSITIVE_AMOUNT, id=7, symbol=symbol)
    schema = export_json(frames.snapshots([row]), folder)

    exported_row = only(read_json_lines(spark, folder, schema))
    document = json.loads(exported_row.pop("json_line"))
    assert document == exported_row
    assert list(document.items()) == [
        ("id", 7),
        ("queried_at", "2026-02-02T00:00:00.00012Z"),
        ("wallet", ALICE),
        ("token_address", GOLD),
        ("symbol", symbol),
        ("decimals", 18),
        ("balance", MIN_POSITIVE_AMOUNT),
    ]


def test_exports_nested_reports_in_public_format(spark, frames, folder):
    pages_df = wallet_pages(frames.snapshots([snapshot(0, "1200.50")]))
    schema = export_json(pages_df, folder)

    document = json.loads(only(read_json_lines(spark, folder, schema))["json_line"])
    expected_latest = {
        "symbol": "GLD",
        "balance": "1200.5",
        "queried_at": "2026-02-02T00:00:00Z",
    }
    assert (document["latest"], document["daily"]) == ([expected_latest], [])
    assert_same(records(read_exported(spark, folder, like=pages_df)), records(pages_df))


def test_export_writes_gzipped_json_lines(spark, frames, folder):
    schema = export_json(
        frames.snapshots(snapshot(n, n) for n in range(500)).coalesce(1), folder
    )

    (file,) = Path(folder).glob("*.json.gz")
    text = gzip.decompress(file.read_bytes()).decode()
    assert sorted(text.splitlines()) == values(
        read_json_lines(spark, folder, schema), "json_line"
    )
    assert text.count("\n") == 500 and file.stat().st_size < len(text) / 4
