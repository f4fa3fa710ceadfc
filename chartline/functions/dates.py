"""Date and timestamp parsing for source strings, and related column expressions.

Results are independent of the session time zone, ANSI mode and time parser policy, and malformed
input never fails a job. All timestamps are TIMESTAMP_NTZ values in UTC.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    hour,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    substring,
    trunc,
    try_to_date,
    weekday,
    when,
)

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LEADING_DATE = rf"\A({_YEAR}-\d\d?-\d\d?)(?!\d)"
_ZONED_TIME = rf"\A({_YEAR}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE})\z"


def leading_date(text: Column | str) -> Column:
    """Parse a leading yyyy-M-d date, or return null. Any time or UTC offset is ignored."""
    # Avoid nullif: Spark plans it as a separate projection, which blocks nested schema pruning.
    return try_to_date(regexp_extract(text, _LEADING_DATE, 1))


def utc_instant(text: Column) -> Column:
    """Parse a full ISO timestamp with a zone offset to UTC. Return null for any other input."""
    local_ts = nullif(regexp_extract(text, _ZONED_TIME, 1), lit("")).try_cast(
        "timestamp_ntz"
    )
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = when(text.endswith("Z"), 0).otherwise(
        sign * (hours * 60 + minutes)
    )
    return local_ts - make_dt_interval(mins=offset_minutes)


def utc_literal(ts: datetime) -> Column:
    """Return a naive datetime as a TIMESTAMP_NTZ literal.

    Passing it directly to F.lit would interpret it in the system time zone.
    """
    return lit(ts.isoformat()).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    return trunc(ts.cast("date"), "month")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding date_trunc's session time zone conversion."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")
