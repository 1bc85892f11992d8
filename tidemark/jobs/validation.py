"""Validate the configured wallet, token and endpoint lists before a job starts."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.watchlist import Watchlist, validate_entries

log = logging.getLogger(__name__)


@dataclass
class ListValidationReport:
    """Valid and invalid entry counts for one list, with a summary of its validation errors."""

    name: str
    valid: int = 0
    bad: int = 0
    findings: list[str] = field(default_factory=list)

    @property
    def is_clean(self) -> bool:
        """Whether the list is non-empty and all of its entries are valid."""
        return self.valid > 0 and self.bad == 0

    def __str__(self) -> str:
        parts = [
            f"{self.name}: {self.valid} valid, {self.bad} bad",
            *sorted(self.findings),
        ]
        return "; ".join(
            parts if self.valid else [*parts, "error: the list has no valid entry"]
        )


def validate_lists(**lists: DataFrame) -> list[ListValidationReport]:
    """Return a report for each list provided: ``wallets``, ``tokens`` or ``endpoints``."""
    reports = {name: ListValidationReport(name) for name in lists}
    grouped = validate_entries(**lists).groupBy("list_name", "problem")
    for name, problem, count, first_id in grouped.agg(
        F.count("*"), F.min("entry_id")
    ).collect():
        if problem is None:
            reports[name].valid += count
        else:
            reports[name].bad += count
            reports[name].findings.append(
                f"bad {problem} in {count}, first in entry {first_id}"
            )
    return list(reports.values())


def log_validation_reports(**lists: DataFrame) -> None:
    """Log each list's report, as a warning if some entries are invalid or an error if none pass."""
    for report in validate_lists(**lists):
        severity = logging.WARNING if report.valid else logging.ERROR
        log.log(logging.INFO if report.is_clean else severity, "%s", report)


def validate_watchlist(wallets: DataFrame, tokens: DataFrame) -> Watchlist:
    """Log the validation reports and return a watchlist of the valid entries."""
    log_validation_reports(wallets=wallets, tokens=tokens)
    return Watchlist(wallets, tokens)
