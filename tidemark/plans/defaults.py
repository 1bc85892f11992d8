"""Default reference time and polling schedule for queries.

The reference time is fixed to keep query results deterministic. The CLI passes the current time
instead.
"""

from datetime import UTC, datetime, timedelta

from tidemark.schedule import Schedule

NOW = datetime(2026, 1, 7, 12, 30, tzinfo=UTC)
HISTORY_START = datetime(2025, 10, 20, tzinfo=UTC)
SCHEDULE = Schedule(timedelta(hours=12), "Europe/Lisbon")
# The two full calendar months before ``NOW``.
PERIOD_START = datetime(2025, 11, 1, tzinfo=UTC)
PERIOD_END = datetime(2026, 1, 1, tzinfo=UTC)
