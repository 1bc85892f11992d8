from datetime import UTC, datetime, timedelta

from tidemark.functions.periods import EPOCH, HOUR
from tidemark.schedule import Schedule
from tidemark.sources.slots import SlotReader

# Daylight saving time in Lisbon ended the next day at 01:00 UTC (UTC+1 to UTC).
MIDNIGHT = datetime(2025, 10, 25, tzinfo=UTC)


def runs(clock_hours, offset=None, run_at_start=True):
    """Poll a reader at each clock time and return its run times and final offset.

    Clock times and run times are in hours since ``MIDNIGHT``.
    """
    clock = iter([MIDNIGHT + hours * HOUR for hours in clock_hours]).__next__
    reader = SlotReader(Schedule(12 * HOUR, "Europe/Lisbon"), clock, run_at_start)
    offset, run_times = offset or reader.initialOffset(), []
    for _ in clock_hours:
        start, offset = offset, reader.latestOffset()
        for partition in reader.partitions(start, offset) if offset != start else ():
            run_times += [
                EPOCH + timedelta(microseconds=ts) for ts, _ in reader.read(partition)
            ]
    return [(run_at - MIDNIGHT) / HOUR for run_at in run_times], offset


def test_runs_trigger_at_startup_and_at_each_local_time_slot():
    assert runs([3, 4, 11, 11.5, 23.2, 35.5, 36])[0] == [3, 11, 23, 36]


def test_only_scheduled_slots_trigger_when_run_at_start_is_disabled():
    assert runs([3, 4, 12], run_at_start=False)[0] == [11]
    assert runs([11, 12], run_at_start=False)[0] == runs([11, 12])[0] == [11]


def test_slots_missed_during_run_or_downtime_are_not_backfilled():
    run_hours, offset = runs([3, 37])
    assert run_hours == [3, 36]
    assert runs([61, 72], offset)[0] == [61, 72]


def test_clock_rollback_does_not_duplicate_runs():
    run_hours, offset = runs([3, 11, 10, 11])
    assert run_hours == [3, 11]
    assert runs([11], offset)[0] == runs([5], offset)[0] == []
