"""Time arithmetic on integer epoch microseconds. Durations are given in seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the ``seconds``-long period containing ``ts``."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def time_bucket(ts: Column | str, seconds: int = 1) -> Column:
    """Round ``ts`` down to a multiple of ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))
