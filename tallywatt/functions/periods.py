"""Aggregation periods for samples, specified as ISO 8601 durations."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_seconds,
)

from tallywatt.functions.clock import (
    BILLING_ZONE,
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    local_date,
)

_FIXED_PERIOD_PATTERN = re.compile(r"PT([1-9]\d{0,3})([MH])")

# Two functions per calendar period: truncate a date to the period start, and advance that start by one period.
_CALENDAR_PERIODS = {
    "P1D": (lambda date: date, lambda start: date_add(start, 1)),
    "P1W": (lambda date: trunc(date, "week"), lambda start: date_add(start, 7)),
    "P1M": (lambda date: trunc(date, "month"), lambda start: add_months(start, 1)),
    "P1Y": (lambda date: trunc(date, "year"), lambda start: add_months(start, 12)),
}


@dataclass(frozen=True)
class Period:
    """An epoch-aligned period of minutes or hours, like ``PT15M``, or a local ``P1D``, ``P1W``, ``P1M`` or ``P1Y``."""

    name: str

    def __post_init__(self) -> None:
        if self.name not in _CALENDAR_PERIODS and not self.seconds:
            raise ValueError(
                f"{self.name!r} is neither like PT15M or PT1H nor one of {list(_CALENDAR_PERIODS)}"
            )

    @property
    def seconds(self) -> int | None:
        """The duration in seconds, or ``None`` for calendar periods, whose length varies with the calendar and DST."""
        match = _FIXED_PERIOD_PATTERN.fullmatch(self.name)
        return int(match[1]) * {"M": MINUTE, "H": HOUR}[match[2]] if match else None

    def bounds(
        self, instant: Column, zone: str = BILLING_ZONE
    ) -> tuple[Column, Column]:
        """Return the start and exclusive end of the period containing ``instant``, in epoch seconds."""
        if self.seconds:
            return (
                floor_to(instant, self.seconds),
                floor_to(instant, self.seconds) + self.seconds,
            )
        truncate_to_start, add_period = _CALENDAR_PERIODS[self.name]
        start_date = truncate_to_start(local_date(instant, zone))
        return _local_midnight(start_date, zone), _local_midnight(
            add_period(start_date), zone
        )


HALF_HOURLY = Period("PT30M")


def _local_midnight(date: Column, zone: str) -> Column:
    return unix_seconds(
        to_utc_timestamp(timestamp_seconds(unix_date(date).cast("bigint") * DAY), zone)
    )
