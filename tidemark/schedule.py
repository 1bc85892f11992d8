"""Polling schedules with runs aligned to wall-clock multiples of an interval."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.periods import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    to_utc,
    to_micros,
    quotient,
    shift_timestamp,
)

SECOND = timedelta(seconds=1)
# How late a run may start before its slot counts as missed.
GRACE_PERIOD = 2 * MINUTE
# Exceeds any slot's duration, even when a UTC offset transition skips the start of a daily slot.
MAX_SLOT_DURATION = 3 * DAY


def system_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def validate_interval(interval: timedelta) -> timedelta:
    """Return ``interval`` if it is seconds or minutes dividing 60, or hours dividing 24."""
    for unit, parent_unit in ((SECOND, MINUTE), (MINUTE, HOUR), (HOUR, DAY)):
        if interval >= unit and not interval % unit and not parent_unit % interval:
            return interval
    raise ValueError(
        f"interval must be seconds or minutes dividing 60, or hours dividing 24, not {interval}"
    )


@dataclass(frozen=True)
class Schedule:
    """A schedule that runs every ``interval``, aligned to wall-clock time in ``zone``."""

    interval: timedelta
    zone: str = "UTC"

    def __post_init__(self) -> None:
        validate_interval(self.interval)
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error

    @property
    def patience(self) -> timedelta:
        """The inactivity timeout after which a feed is considered stalled."""
        return 2 * self.interval

    def latest_overdue(self, now: datetime) -> datetime:
        """Return the latest scheduled time whose grace period has expired as of ``now``."""
        return self._last_due_before(to_utc(now) - GRACE_PERIOD)

    def current_slot(self, now: datetime) -> datetime:
        """Return the latest scheduled time at or before ``now``."""
        return self._last_due_before(to_utc(now) + timedelta.resolution)

    def _last_due_before(self, cutoff: datetime) -> datetime:
        last_segment = Slots(self, cutoff - MAX_SLOT_DURATION, cutoff).stretches[-1]
        return last_segment.start + (last_segment.slots - 1) * self.interval


class SlotSegment(NamedTuple):
    """Evenly spaced slots between two UTC offset transitions, such as DST changes."""

    first_number: int
    start: datetime
    slots: int


class Slots:
    """The schedule slots that start in ``[start, end)``, indexed from 0.

    Slots are stored as segments between UTC offset transitions rather than enumerated, so
    converting between timestamps and slot indexes takes only arithmetic, even for short intervals.
    """

    def __init__(self, schedule: Schedule, start: datetime, end: datetime) -> None:
        self.interval = schedule.interval
        self.stretches: list[SlotSegment] = []
        self.count = 0
        zone = ZoneInfo(schedule.zone)
        for range_start, range_end in _split_at_offset_transitions(
            zone, to_utc(start), to_utc(end)
        ):
            first_slot = (
                range_start
                + (EPOCH - range_start - _get_utc_offset(zone, range_start))
                % self.interval
            )
            num_slots = -((first_slot - range_end) // self.interval)
            if num_slots > 0:
                self.stretches.append(SlotSegment(self.count, first_slot, num_slots))
                self.count += num_slots

    def number_at(self, timestamp: Column) -> Column:
        """Return the index of the last slot starting at or before ``timestamp``, or -1 if none."""
        slot_index = F.when(timestamp.isNull(), F.lit(None).cast("bigint"))
        for segment in reversed(self.stretches):
            elapsed_micros = F.unix_micros(timestamp) - to_micros(segment.start - EPOCH)
            slot_offset = F.least(
                quotient(elapsed_micros, to_micros(self.interval)),
                F.lit(segment.slots - 1),
            )
            slot_index = slot_index.when(
                elapsed_micros >= 0, segment.first_number + slot_offset
            )
        return slot_index.otherwise(-1)

    def start_of(self, slot_index: Column) -> Column:
        """Return the start timestamp of the slot at ``slot_index``."""
        start = F.when(slot_index < 0, F.lit(None).cast("timestamp"))
        for segment in reversed(self.stretches):
            slot_offset = slot_index - segment.first_number
            start = start.when(
                slot_offset >= 0,
                shift_timestamp(F.lit(segment.start), self.interval, slot_offset),
            )
        return start


def _get_utc_offset(zone: ZoneInfo, timestamp: datetime) -> timedelta:
    return timestamp.astimezone(zone).utcoffset()


def _split_at_offset_transitions(
    zone: ZoneInfo, start: datetime, end: datetime
) -> Iterator[tuple[datetime, datetime]]:
    """Split ``[start, end)`` at the UTC offset transitions of ``zone``."""
    day = start.replace(microsecond=0)
    while day < end:
        transition = _find_offset_transition_within_day(zone, day)
        if transition is not None and transition < end:
            yield start, transition
            start = transition
        day += DAY
    yield start, end


def _find_offset_transition_within_day(
    zone: ZoneInfo, start: datetime
) -> datetime | None:
    def has_offset_changed(seconds: int) -> bool:
        return _get_utc_offset(zone, start + seconds * SECOND) != _get_utc_offset(
            zone, start
        )

    if not has_offset_changed(DAY // SECOND):
        return None
    return (
        start + bisect_left(range(DAY // SECOND), True, key=has_offset_changed) * SECOND
    )
