"""Column expressions for local timestamps, weeks and post date labels.

None of them depend on the system clock or the session time zone, so reruns are deterministic.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfdrift.functions.text import SPACE

# Seconds per unit in relative labels such as "5 h". Years ("y") use calendar arithmetic instead.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}

MONTHS = (
    "january february march april may june july august september october november december"
).split()

_RELATIVE_DATE_PATTERN = rf"\A{SPACE}*+([0-9]{{1,3}}){SPACE}++([smhdwy]){SPACE}*+\z"
_CALENDAR_DATE_PATTERN = (
    rf"\A{SPACE}*+([0-9]{{1,2}}){SPACE}++([a-z]++)(?:{SPACE}++([0-9]{{4}}))?{SPACE}*+\z"
)


def to_local_time(captured_at: Column, utc_offset: timedelta) -> Column:
    """Convert a UTC capture timestamp to local wall-clock time."""
    return captured_at + _seconds_interval(F.lit(int(utc_offset.total_seconds())))


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate a timestamp to the second."""
    return timestamp - _seconds_interval(F.extract(F.lit("second"), timestamp) % 1)


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp - _seconds_interval(F.extract(F.lit("second"), timestamp))


def to_microseconds(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds, for computing exact durations."""
    since_epoch = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def parse_report_time(text: Column) -> Column:
    """Read exactly the form ``2024-01-15 09:30:05``; anything else is null."""
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(is_well_formed, text).try_cast("timestamp_ntz")


def resolve_relative_date(label: Column, as_of: Column) -> Column:
    """Resolve a label such as ``5 h`` or ``2 d`` to a date, relative to local time ``as_of``."""
    count, unit = (
        _extract_label_part(label, _RELATIVE_DATE_PATTERN, group) for group in (1, 2)
    )
    count = count.try_cast("int")
    unit_seconds = F.create_map(
        *(F.lit(item) for pair in UNIT_SECONDS.items() for item in pair)
    )
    shifted_by_seconds = as_of - _seconds_interval(
        count * F.try_element_at(unit_seconds, unit)
    )
    shifted_by_years = F.add_months(as_of.cast("date"), -12 * count)
    return F.when(unit == "y", shifted_by_years).otherwise(
        shifted_by_seconds.cast("date")
    )


def resolve_calendar_date(label: Column, as_of: Column) -> Column:
    """The date meant by ``28 December 2023``, or by ``5 January at 10:15`` in ``as_of``'s year."""
    day, month_name, year = (
        _extract_label_part(label, _CALENDAR_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.lit(MONTHS), month_name)
    year = F.when(year == "", F.format_string("%04d", F.year(as_of))).when(
        year != "0000", year
    )
    date_string = F.concat(year, F.lit("-"), month.cast("string"), F.lit("-"), day)
    return F.when(month > 0, date_string).try_cast("date")


def resolve_date(label: Column, as_of: Column) -> Column:
    """Resolve a relative or calendar label to a post's local date, or null if unparseable."""
    return F.coalesce(
        resolve_relative_date(label, as_of), resolve_calendar_date(label, as_of)
    )


def _extract_label_part(label: Column, pattern: str, group: int) -> Column:
    without_time_of_day = F.substring_index(label, " at", 1)
    return F.regexp_extract(F.lower(without_time_of_day), pattern, group)


def _seconds_interval(seconds: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
