"""Time arithmetic on zone-less timestamps that never consults a time zone.

Casting a ``timestamp_ntz`` to ``timestamp`` interprets it in the session
time zone, where daylight-saving gaps can reorder or shift values.  These
builders read the calendar fields instead, so results are the same whatever
the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    t = _col(ts)
    return (
        F.unix_date(t.cast("date")).cast("long") * F.lit(86400)
        + F.hour(t) * F.lit(3600)
        + F.minute(t) * F.lit(60)
        + F.second(t)
    )


def seconds(n: int) -> Column:
    """A day-time interval of ``n`` seconds."""
    return F.make_dt_interval(secs=F.lit(n).cast("decimal(18,6)"))


def elapsed(start: Column | str, end: Column | str) -> Column:
    """``end - start`` as a day-time interval.

    Subtracting zone-less timestamps is pure calendar arithmetic, and
    intervals compare directly with :func:`seconds`.
    """
    return _col(end) - _col(start)


def _fraction(t: Column) -> Column:
    """Sub-second part of a timestamp as an exact decimal."""
    return F.date_part(F.lit("SECOND"), t) - F.second(t)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double.

    Whole seconds and sub-second parts are subtracted separately (as an
    integer and an exact decimal), so the difference keeps microsecond
    precision however far the timestamps are from the epoch.
    """
    s, e = _col(start), _col(end)
    whole = (epoch_seconds(e) - epoch_seconds(s)).cast("decimal(20,6)")
    return (whole + (_fraction(e) - _fraction(s))).cast("double")
