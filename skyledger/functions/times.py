"""Timezone-naive date and timestamp expressions. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# API timestamps use YYYY-MM-DDTHH:MM. The regex validates the format; a cast validates the calendar date.
TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d\z"

DEFAULT_LOOKBACK_DAYS = 7

_WHOLE_HOURS = [f"T{hour:02d}:00" for hour in range(24)]


def parse_time(text: Column) -> Column:
    """Parse `text` as a timestamp, returning null if it is invalid."""
    return F.when(
        _looks_like_whole_hour(text) | text.rlike(TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def parse_day(text: Column) -> Column:
    """Parse like `parse_time`, but return only the date. No timestamp is built, so it is a cheaper validity check."""
    return F.when(
        _is_day_and_whole_hour(text) | text.rlike(TIME_PATTERN), text.try_cast("date")
    )


def format_date(moment: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM-DD`."""
    return moment.cast("date").cast("string")


def to_epoch_days(moment: Column) -> Column:
    """Convert a date, timestamp or `YYYY-MM-DD` string to days since the Unix epoch."""
    return F.unix_date(moment.cast("date"))


def hour_number(moment: Column) -> Column:
    """Convert a timestamp to whole wall-clock hours since the Unix epoch, for ranges and differences."""
    return to_epoch_days(moment).cast("long") * 24 + F.hour(moment)


def to_epoch_minutes(moment: Column) -> Column:
    """Convert a timestamp to whole wall-clock minutes since the Unix epoch."""
    return hour_number(moment) * 60 + F.minute(moment)


def from_hour_number(hours: Column) -> Column:
    """Convert epoch hours to a timestamp. Inverse of `hour_number`."""
    return from_epoch_minutes(hours * 60)


def from_epoch_minutes(minutes: Column) -> Column:
    """Convert epoch minutes to a timestamp. Inverse of `to_epoch_minutes`."""
    return add_minutes(F.lit("1970-01-01").cast("timestamp_ntz"), minutes)


def add_minutes(moment: Column, minutes: Column | int) -> Column:
    """Add the given number of minutes to a timestamp."""
    return F.timestamp_add("MINUTE", F.lit(minutes), moment)


def lookback_start(end_date: Column, days: Column) -> Column:
    """Return the lookback start date, or null on overflow. The range is inclusive, so the default spans eight days."""
    return F.date_from_unix_date(
        F.try_subtract(
            F.unix_date(end_date), F.coalesce(days, F.lit(DEFAULT_LOOKBACK_DAYS))
        )
    )


def _looks_like_whole_hour(text: Column) -> Column:
    """Fast path that skips the costly regex for most rows: text that passes this and a cast matches `TIME_PATTERN`."""
    has_separators = (F.instr(text, "-") == 5) & (F.instr(text, "T") == 11)
    return (F.octet_length(text) == 16) & text.endswith(":00") & has_separators


def _is_day_and_whole_hour(text: Column) -> Column:
    """Equivalent fast path for date casts, which ignore everything after a space or `T`."""

    def byte_substring(start: int, length: int) -> Column:
        # Slicing by byte offset avoids scanning the preceding characters.
        return F.substring(text.cast("binary"), start, length).cast("string")

    has_dashes = (byte_substring(5, 1) == "-") & (byte_substring(8, 1) == "-")
    return (
        byte_substring(11, 7).isin(_WHOLE_HOURS)
        & has_dashes
        & ~byte_substring(10, 1).isin(" ", "T")
    )
