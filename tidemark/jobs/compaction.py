"""Compaction of date partitions that frequent appends have fragmented into many small files."""

import logging
import math

from pyspark.sql import functions as F

from tidemark.sources.tables import CROWDED_FOLDERS, DATE, Dates, Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000


def compact(
    table: Table,
    dates: Dates = None,
    rows_per_file: int = ROWS_PER_FILE,
    slack: int = 1,
) -> dict[str, int]:
    """Sort and rewrite each of ``dates`` that has more than ``slack`` times its target file count.

    Other partitions are left untouched, and all rewrites are applied in a single commit. Returns
    the original file count of each rewritten date.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be at least 1, not {rows_per_file}")
    file_counts = table.file_counts(dates)
    multi_file_df = table.scan({date for date in file_counts if file_counts[date] > 1})
    rows_by_date, folder_counts = {}, table.dates
    for date, row_count in (
        multi_file_df.groupBy(F.col(DATE).cast("string")).count().collect()
    ):
        target_files = math.ceil(row_count / rows_per_file)
        # A large date from a single write shares its first and last range with other dates.
        boundary_files = 2 if target_files > 1 and folder_counts[date] == 1 else 0
        if file_counts[date] > slack * target_files + boundary_files:
            rows_by_date[date] = row_count
    if rows_by_date:
        table.regroup_files(rows_by_date, rows_per_file)
    log.info(
        "compacted %d of %d dates in %s",
        len(rows_by_date),
        len(folder_counts),
        table.path,
    )
    return {date: file_counts[date] for date in rows_by_date}


def compact_if_fragmented(*tables: Table) -> None:
    """Compact date partitions fragmented by many writes. This is a no-op if there are none."""
    for table in tables:
        fragmented_dates = {
            date
            for date, folder_count in table.dates.items()
            if folder_count >= CROWDED_FOLDERS
        }
        if fragmented_dates:
            compact(table, fragmented_dates, slack=2)
