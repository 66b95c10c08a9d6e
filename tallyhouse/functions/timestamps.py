"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight saving time gap. These helpers are independent of the time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.numeric import integer_divide

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return integer_divide(as_column(end) - as_column(start), F.lit(MICROSECOND))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(_epoch(), ts)


def period_number(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the period containing `ts`, in periods of `duration` since the epoch."""
    micros = epoch_micros(ts)
    period_micros = duration // MICROSECOND
    return integer_divide(micros - F.pmod(micros, period_micros), period_micros)


def period_start(period_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp for a period index produced by `period_number`."""
    return _epoch() + F.lit(duration) * as_column(period_index)


def hour_number(ts: ColumnOrName) -> Column:
    """Return hours since the epoch, like `period_number` but using cheaper integer arithmetic."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(ts), "month")


def month_number(ts: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(ts) * 12 + F.month(ts)
