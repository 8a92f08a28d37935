"""Helpers for UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    least,
    lit,
    pmod,
    schema_of_variant,
    substring,
    timestamp_add,
    trunc,
    try_variant_get,
    unix_micros,
    when,
)

from tapehouse.functions.evaluation import extract_first_match, let

Instant = datetime | date | str

MAX_UNIX_SECONDS = 2e10

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def instant(value: Instant) -> Column:
    """Build a timestamp literal from a datetime, date or ISO string. Naive values are UTC."""
    dt = datetime.fromisoformat(value if isinstance(value, str) else value.isoformat())
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def earliest() -> Column:
    """Return the minimum timestamp, used as a sentinel for an unbounded start."""
    return instant(datetime.min)


def latest() -> Column:
    """Return the maximum timestamp, used as a sentinel for an unbounded end."""
    return instant(datetime.max)


def to_utc_ntz(ts: Column) -> Column:
    """Convert a Spark `timestamp` to the equivalent `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), instant("1970-01-01"))


def between(ts: Column, start: Instant | None, end: Instant | None) -> Column:
    """Return whether `ts` is within the inclusive bounds. None means unbounded."""
    after_start = lit(True) if start is None else ts >= instant(start)
    before_end = lit(True) if end is None else ts <= instant(end)
    return after_start & before_end


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def unix_seconds(ts: Column) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return seconds_between(instant("1970-01-01"), ts)


def descending_time_key(ts: Column) -> Column:
    """Build a sort key that orders `ts` descending, for use in struct comparisons."""
    return instant("1970-01-01") - ts


def utc_day(ts: Column) -> Column:
    """Return the UTC date."""
    return ts.cast("date")


def utc_week_start(ts: Column) -> Column:
    """Return the Monday of the UTC week."""
    return trunc(utc_day(ts), "week")


def month_of(ts: Column) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(ts), "month")


def weekdays_before(day: Column) -> Column:
    """Count weekdays (Monday to Friday) from a fixed Monday up to, but excluding, `day`."""
    days = datediff(day, lit("1970-01-05").cast("date"))
    return floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(5))


def weekdays_between(start: Column, end: Column) -> Column:
    """Count weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (weekdays_before(end) - weekdays_before(date_add(start, 1))).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date as midnight UTC; null if invalid."""
    return extract_first_match(text, rf"^({_DATE})\z").try_cast("timestamp_ntz")


def parse_time_text(text: Column) -> Column:
    """Parse a date or a timestamp with optional fraction and offset to UTC; null if invalid."""
    local_ts = extract_first_match(
        text, rf"^({_DATE}(?:\z|{_TIME})){_ZONE}?\z"
    ).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    hours = substring(text, -5, 2).try_cast("int")
    minutes = hours * 60 + substring(text, -2, 2).try_cast("int")
    has_offset = sign.isin("+", "-") & (substring(text, -3, 1) == ":")
    minutes_to_utc = when(~has_offset, 0).when(sign == "+", -minutes).otherwise(minutes)
    return timestamp_add("MINUTE", minutes_to_utc, local_ts)


def parse_time(value: Column) -> Column:
    """Parse a timestamp from a variant holding a string or whole Unix seconds; null if invalid."""
    type_name = schema_of_variant(value)
    seconds = try_variant_get(value, "$", "double")
    is_unix = (
        (type_name != "BOOLEAN")
        & seconds.between(0, MAX_UNIX_SECONDS)
        & (seconds % 1 == 0)
    )
    return when(type_name == "STRING", let(value.cast("string"), parse_time_text)).when(
        is_unix, timestamp_add("SECOND", seconds.cast("long"), instant("1970-01-01"))
    )
