"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(date: Column | str) -> list[Column]:
    """year, quarter, month and day of month of a date, as INT columns."""
    d = _col(date)
    return [F.year(d).alias("year"), F.quarter(d).alias("quarter"),
            F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``.

    31 January to 1 February is 1; 1 to 31 January is 0.  Spark's
    ``months_between`` and ``timestampdiff(MONTH, ...)`` measure elapsed
    fractions of months instead, so they are not used here.
    """
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def date_key(date: Column | str) -> Column:
    """Integer key yyyyMMdd, e.g. 20170301; NULL for a NULL date."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quarter_start(date: Column | str) -> Column:
    """First day of the calendar quarter holding ``date``."""
    return F.trunc(_col(date), "quarter")


def quarters_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar quarters from ``earlier``'s quarter to ``later``'s."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 4 + F.quarter(a) - F.quarter(b)).cast("int")


def utc_wall_clock(ts: Column | str) -> Column:
    """A TIMESTAMP as its UTC wall-clock TIMESTAMP_NTZ.

    Calendar cuts on change times (days, months) then mean UTC days and
    months whatever the session time zone is.
    """
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
