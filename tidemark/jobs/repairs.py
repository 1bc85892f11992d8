"""Repair of incorrect token decimals, either in a copy of the history or in place.

The old values are committed to the audit table first, then the store is updated in a single commit.
An interrupted run therefore never loses an old value or exposes a partially repaired store.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import cached
from tidemark.distributed.joins import LookupJoin
from tidemark.operators.repairs import (
    KEPT,
    REPAIRED,
    UNREPAIRABLE,
    restate_snapshots,
    true_decimals,
)
from tidemark.sources.schemas import BALANCE_COLUMNS
from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import Table

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ("action", "old_decimals", "old_balance")


class RepairReport(NamedTuple):
    """Counts of repaired and unrepairable snapshots among those with incorrect decimals."""

    repaired: int
    unrepairable: int


def repairs_table(store: BalanceStore) -> Table:
    """Return the audit table of snapshots that had incorrect decimals, with their old values."""
    schema = (
        "id bigint, queried_at timestamp, action string, old_decimals smallint, "
        "old_balance decimal(37,18)"
    )
    return Table(
        store.spark, f"{store.path}/decimal_repairs", schema, dated_by="queried_at"
    )


def write_repaired(snapshots: DataFrame, target: BalanceStore) -> RepairReport:
    """Overwrite ``target`` with all ``snapshots``, restating those with incorrect decimals."""
    restated_df = restate_snapshots(snapshots, true_decimals(snapshots))
    audit_table = repairs_table(target)
    audit_table.replace(_select_repair_outcomes(restated_df))
    target.replace(restated_df)
    return _report_repairs(audit_table.read())


def repair_in_place(store: BalanceStore) -> RepairReport:
    """Repair a store in place, rewriting only the date partitions with repairable snapshots.

    Rows keep their ids, so streams already consuming the store do not reprocess them.
    """
    correct_decimals = true_decimals(store.read())
    with cached(
        _select_repair_outcomes(restate_snapshots(store.read(), correct_decimals))
    ) as outcomes_df:
        repairs_table(store).upsert(outcomes_df, ["id"])
        if dates := store.dates_of(outcomes_df.filter(F.col("action") == REPAIRED)):
            store.replace(restate_snapshots(store.read(dates), correct_decimals), dates)
        return _report_repairs(outcomes_df)


def with_outcomes(store: BalanceStore) -> DataFrame:
    """Left-join the stored snapshots with their repair outcomes from the audit table."""
    outcome_lookup = LookupJoin(
        repairs_table(store).read().select("id", *OUTCOME_COLUMNS), ["id"]
    )
    snapshots = store.read().select(*BALANCE_COLUMNS)
    return outcome_lookup.join(snapshots, spread_by="id", how="left").fillna(
        {"action": KEPT}
    )


def _select_repair_outcomes(restated_df: DataFrame) -> DataFrame:
    return restated_df.filter(F.col("action") != KEPT).select(
        "id", "queried_at", *OUTCOME_COLUMNS
    )


def _report_repairs(outcomes_df: DataFrame) -> RepairReport:
    counts = (
        F.count_if(F.col("action") == action) for action in (REPAIRED, UNREPAIRABLE)
    )
    report = RepairReport(*outcomes_df.agg(*counts).first())
    log.info("repaired %d snapshots; %d could not be repaired", *report)
    return report
