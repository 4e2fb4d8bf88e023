"""Time parsing, trip durations and rounding as Catalyst expressions.

All times are wall-clock ``timestamp_ntz`` values, so a trip across a daylight-saving
change keeps its clock-face length and no session time zone can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trip time text: 'yyyy-MM-dd HH:mm:ss' with an optional fraction of a second.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

MICROS_PER_TENTH_MINUTE = 6_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: Column | str) -> Column:
    """Text to ``timestamp_ntz`` keeping fractions; NULL unless the text has the exact
    'yyyy-MM-dd HH:mm:ss[.f]' form and names a real calendar time."""
    text = _col(text)
    return F.when(text.rlike(TRIP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_trip_time_seconds(text: Column | str) -> Column:
    """Like ``parse_trip_time`` but truncated to whole seconds (the stored form)."""
    text = _col(text)
    return F.when(text.rlike(TRIP_TIME_PATTERN),
                  F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, read field by field so
    that no session time zone (and no daylight-saving gap) enters the arithmetic."""
    ts = _col(ts)
    days = F.unix_date(ts.cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    tod = (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
           + (seconds * 1_000_000).cast("long"))
    return days * 86_400_000_000 + tod


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Signed wall-clock microseconds from start to end (01:50 to 03:10 is 80 minutes
    even on the night the clocks change)."""
    return wall_micros(end) - wall_micros(start)


def round_micros_to_tenth_minutes(micros: Column) -> Column:
    """Exact half-to-even rounding of a microsecond count to whole tenths of a minute.

    Works on the integer count, so no binary floating-point value sits between the
    clock difference and the rounding (15 s -> 2 tenths, 9 s -> 2, 3 s -> 0, -90 s -> -15).
    """
    unit = F.lit(MICROS_PER_TENTH_MINUTE).cast("long")
    rem = F.pmod(micros, unit)
    quot = ((micros - rem) / unit).cast("long")
    twice = rem * 2
    up = (twice > unit) | ((twice == unit) & (F.pmod(quot, F.lit(2)) == 1))
    return F.when(micros.isNull(), None).otherwise(quot + F.when(up, 1).otherwise(0))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """(end - start) in minutes, rounded to one decimal half-to-even, signed."""
    tenths = round_micros_to_tenth_minutes(elapsed_micros(start, end))
    return (tenths / F.lit(10.0)).cast("double")


def with_duration_minutes(df, start: Column | str, end: Column | str, out: str = "duration"):
    """Adds ``out`` = ``duration_minutes(start, end)``, computing the microsecond count once
    in its own projection so the rounding refers to it instead of repeating it."""
    tmp = f"__{out}_micros"
    with_micros = df.withColumn(tmp, elapsed_micros(start, end))
    tenths = round_micros_to_tenth_minutes(F.col(tmp))
    return with_micros.withColumn(out, (tenths / F.lit(10.0)).cast("double")).drop(tmp)


def minutes_exact(start: Column | str, end: Column | str) -> Column:
    """(end - start) in minutes, unrounded."""
    return elapsed_micros(start, end) / F.lit(60_000_000.0)


def parse_weather_date(text: Column | str) -> Column:
    """Month/day/year text with unpadded month and day, NULL when it does not parse."""
    return F.try_to_date(_col(text), "M/d/yyyy")


def format_seconds(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a wall-clock time, fractions dropped."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def nan_to_null(c: Column | str) -> Column:
    """NaN doubles become NULL so that averages and integer casts stay defined."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def hour_of(ts: Column | str) -> Column:
    """Wall-clock time truncated to the hour, as ``timestamp_ntz``; no time zone applies."""
    text = F.substring(_col(ts).cast("string"), 1, 13)
    return F.concat(text, F.lit(":00:00")).try_cast("timestamp_ntz")
