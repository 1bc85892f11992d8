from decimal import Decimal

import pytest

from tests.compare import values
from tests.faults import stopped_before_commit
from tests.rows import SILVER, snapshot
from tidemark.jobs.repairs import repair_in_place, with_outcomes, write_repaired
from tidemark.operators.repairs import restate_snapshots, true_decimals
from tidemark.sources.store import BalanceStore


def make_snapshots(
    count, decimals, raw_balance="1500", balance="1.5", when=0, **overrides
):
    fields = {"decimals": decimals, "raw_balance": raw_balance} | overrides
    return [snapshot(when, balance, **fields) for _ in range(count)]


def test_repairs_only_parseable_amounts_that_do_not_overflow(
    spark, frames, folder, no_broadcast
):
    raw_balances = ("2500", "0", " 1", "1" + "0" * 22)
    rows = make_snapshots(5, 3) + [
        row for raw in raw_balances for row in make_snapshots(1, 18, raw, balance=7)
    ]
    store = BalanceStore(spark, folder)

    assert write_repaired(frames.snapshots(rows), store) == (2, 2)
    columns = ("action", "decimals", "balance", "old_decimals", "old_balance")
    assert values(with_outcomes(store), *columns) == [
        *[("kept", 3, Decimal("1.5"), None, None)] * 5,
        ("repaired", 3, 0, 18, 7),
        ("repaired", 3, Decimal("2.5"), 18, 7),
        *[("unrepairable", 18, 7, None, None)] * 2,
    ]


def test_skips_repair_when_most_common_decimals_are_tied_or_out_of_range(frames):
    tied = make_snapshots(2, 3) + make_snapshots(2, 18)
    out_of_range = make_snapshots(2, 256, token_address=SILVER) + make_snapshots(
        1, 3, token_address=SILVER
    )
    snapshots = frames.snapshots(tied + out_of_range)
    assert (
        values(restate_snapshots(snapshots, true_decimals(snapshots)), "action")
        == ["kept"] * 7
    )


def test_repair_in_place_is_atomic_and_rewrites_only_affected_files(
    spark, frames, folder
):
    def reopen():
        return BalanceStore(spark, folder)

    reopen().append(
        frames.snapshots(
            make_snapshots(2, 3) + make_snapshots(1, 0, balance=1500, when=1)
        )
    )
    files_before = set(reopen().read().inputFiles())
    with stopped_before_commit(2):
        repair_in_place(reopen())
    assert values(reopen().read(), "decimals") == [0, 3, 3]

    assert repair_in_place(reopen()) == (1, 0)
    assert repair_in_place(reopen()) == (0, 0)
    assert len(files_before - set(reopen().read().inputFiles())) == 1
    assert values(with_outcomes(reopen()), "balance", "old_balance") == [
        (Decimal("1.5"), old_balance) for old_balance in (None, None, 1500)
    ]
