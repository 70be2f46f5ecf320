"""Date and time helpers for bucketing, time zone conversion, formatting and parsing, based on epoch seconds."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    extract,
    format_string,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    translate,
    trunc,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

from tallywatt.schemas import OPEN_END_EPOCH, OPEN_START_EPOCH

MINUTE = 60
HALF_HOUR = 1800
HOUR = 3600
DAY = 86400
HALF_HOURS_PER_DAY = DAY // HALF_HOUR

BILLING_ZONE = "Europe/London"

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_ISO_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})\z"
)
_LOCAL_TIME_PATTERN = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(seconds: Column | str, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return _to_column(seconds) - pmod(seconds, lit(step))


def time_bucket(seconds: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``seconds``, counted from the epoch."""
    return call_function("div", floor_to(seconds, bucket_seconds), lit(bucket_seconds))


def clamped_time_bucket(
    seconds: Column | str,
    bucket_seconds: int = DAY,
    span: tuple[int, int] = (OPEN_START_EPOCH, OPEN_END_EPOCH),
) -> Column:
    """Like ``time_bucket``, but clamp ``seconds`` to ``span``, which must not start before the epoch.

    This limits the number of buckets an interval can cover, however extreme its bounds are.
    """
    lower_bound, upper_bound = span
    return call_function(
        "div",
        least(greatest(seconds, lit(lower_bound)), lit(upper_bound)),
        lit(bucket_seconds),
    )


def to_local_seconds(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to wall-clock time in ``zone``, as seconds since 1970-01-01 00:00 local time."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def seconds_to_timestamp_ntz(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a timestamp without time zone."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + _to_column(seconds).cast(
        "interval second"
    )


def to_local_timestamp(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to wall-clock time in ``zone``, as a timestamp without time zone."""
    return seconds_to_timestamp_ntz(to_local_seconds(seconds, zone))


def seconds_to_date(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a date. Epoch seconds give the UTC date."""
    return date_from_unix_date(time_bucket(seconds, DAY).cast("int"))


def local_date(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to the calendar date in ``zone``."""
    return seconds_to_date(to_local_seconds(seconds, zone))


def local_month(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to the date in ``zone``, truncated to the first day of the month."""
    return trunc(local_date(seconds, zone), "month")


def start_of_local_day(instant: int, zone: str) -> int:
    """Return the start of the day in ``zone`` that contains ``instant``, in epoch seconds."""
    return int(
        datetime.fromtimestamp(instant, ZoneInfo(zone))
        .replace(hour=0, minute=0, second=0, fold=0)
        .timestamp()
    )


def overlapping_local_days(utc_day: int, zone: str) -> range:
    """Return the local days in ``zone`` that overlap a UTC day. All days are ``clamped_time_bucket`` indices."""
    utc_bounds = (utc_day * DAY, utc_day * DAY + DAY - 1)
    local_bounds = (
        bound
        + int(datetime.fromtimestamp(bound, ZoneInfo(zone)).utcoffset().total_seconds())
        for bound in utc_bounds
    )
    first_day, last_day = (
        min(max(seconds, OPEN_START_EPOCH), OPEN_END_EPOCH) // DAY
        for seconds in local_bounds
    )
    return range(first_day, last_day + 1)


def local_month_bounds(instant: int, zone: str) -> tuple[int, int]:
    """Return the start and exclusive end of the month in ``zone`` that contains ``instant``, in epoch seconds."""
    local_time = datetime.fromtimestamp(instant, ZoneInfo(zone))
    month_start = datetime(
        local_time.year, local_time.month, 1, tzinfo=local_time.tzinfo
    )
    return int(month_start.timestamp()), int(
        (month_start + timedelta(days=32)).replace(day=1).timestamp()
    )


def half_hour_of_day(seconds: Column | str) -> Column:
    """Return the half-hour index within the day, from 0 (00:00) to 47 (23:30)."""
    return time_bucket(pmod(seconds, lit(DAY)), HALF_HOUR).cast("int")


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(date) >= 5


def format_month(date: Column | str) -> Column:
    """Format a date as its year and month, like ``2025-01``."""
    return substring_index(_to_column(date).cast("string"), "-", 2)


def format_iso_week(date: Column | str) -> Column:
    """Format a date as its ISO week-year and week, like ``2025wk01``."""
    return format_string(
        "%04dwk%02d", extract(lit("YEAROFWEEK"), date), weekofyear(date)
    )


def format_datetime(seconds: Column | str) -> Column:
    """Format seconds since 1970-01-01 00:00 as a date and time, like ``2025-01-03T23:30:00``."""
    return translate(seconds_to_timestamp_ntz(seconds).cast("string"), " ", "T")


def format_iso_utc(seconds: Column | str) -> Column:
    """Format epoch seconds as an ISO 8601 UTC timestamp, like ``2025-01-03T23:30:00+00:00``."""
    return concat(format_datetime(seconds), lit("+00:00"))


def parse_instant(text: Column, blank: int | None = None) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to epoch seconds.

    Null or empty input returns ``blank``. Malformed or invalid timestamps always return null.
    """
    parsed = when(
        text.rlike(_ISO_TIME_PATTERN), unix_seconds(text.try_cast("timestamp"))
    )
    return (
        parsed
        if blank is None
        else parsed.when(text.isNull() | (text == ""), lit(blank))
    )


def parse_local_instant(text: Column, zone: str) -> Column:
    """Like ``parse_instant``, but interpret a timestamp without an offset as local time in ``zone``.

    An ambiguous time (DST overlap) resolves to the earlier instant. A nonexistent time (DST gap) uses the offset
    from before the transition.
    """
    parsed_in_zone = unix_seconds(concat(text, lit(f" {zone}")).try_cast("timestamp"))
    return when(text.rlike(_LOCAL_TIME_PATTERN), parsed_in_zone).otherwise(
        parse_instant(text)
    )
