"""Time arithmetic on TIMESTAMP_NTZ values that hold UTC, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def date_lit(text: str) -> Column:
    return F.expr(f"DATE'{text}'")


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a UTC TIMESTAMP_NTZ; 0, NULL and seconds outside years 1 to 9999 give NULL."""
    usable = F.when(seconds.between(-62135596800, 253402300799) & (seconds != 0), seconds)
    return F.timestamp_add("SECOND", usable, F.expr(EPOCH_SQL))


def utc_wall_time(instant: Column) -> Column:
    """A zoned TIMESTAMP as the TIMESTAMP_NTZ of its UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_SQL))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ, from its calendar fields.

    Built from date, hour, minute and second fields rather than ``timestampdiff``, whose
    result for a wall-clock time inside the session zone's daylight-saving gap is shifted.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    whole = days * F.lit(86400) + F.hour(ts).cast("bigint") * F.lit(3600) + F.minute(ts).cast("bigint") * F.lit(60)
    return whole * F.lit(1_000_000) + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a TIMESTAMP_NTZ (fractions dropped)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def floor_to_seconds(ts: Column, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` slot that contains ``ts``; slots start at epoch multiples."""
    secs = F.floor(epoch_micros(ts) / F.lit(1_000_000 * step_seconds)) * F.lit(step_seconds)
    return F.timestamp_add("SECOND", secs, F.expr(EPOCH_SQL))


def hour_start(ts: Column) -> Column:
    """The UTC hour containing ``ts`` as TIMESTAMP_NTZ."""
    return floor_to_seconds(ts, 3600)


def hour_ceiling(ts: Column) -> Column:
    """The first hour boundary at or after ``ts``."""
    secs = F.ceil(epoch_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600)
    return F.timestamp_add("SECOND", secs, F.expr(EPOCH_SQL))


def month_start(ts: Column) -> Column:
    """First day of the UTC month of ``ts`` as DATE."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1_000_000.0)


def job_hour(job_id_col: str = "job_id") -> Column:
    """The collection hour encoded in a job key (``yyyyMMdd_HH``, ``_``, then the name).

    Keys without a valid hour prefix give NULL.
    """
    c = f"`{job_id_col}`"
    return F.expr(
        f"CASE WHEN substring({c}, 1, 11) RLIKE '^[0-9]{{8}}_[0-9]{{2}}$' THEN "
        f"try_cast(concat(substring({c},1,4),'-',substring({c},5,2),'-',substring({c},7,2),' ',"
        f"substring({c},10,2),':00:00') AS timestamp_ntz) END"
    )
