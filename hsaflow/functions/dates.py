"""Date derivations used by the reports and features.

Ages and tenure are measured at an explicit ``as_of`` date rather than the
wall clock, so a job gives the same answer whenever it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2015, 1, 1)


def as_of_value(as_of: dt.date | dt.datetime | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to a datetime (default 2015-01-01)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so it never shifts with the session time zone."""
    return F.lit(as_of_value(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' text of a timestamp; null stays null."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def age_at(birth_year: Column | str, as_of=None) -> Column:
    """Age as year(as_of) minus birth year."""
    year = as_of_value(as_of).year
    by = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    return (F.lit(year) - by).cast("int")


def tenure_months(start: Column | str, as_of=None, january_start: bool = False) -> Column:
    """Whole calendar months from ``start`` to ``as_of``.

    A partial month does not count: the count drops by one when the day and
    time of ``as_of`` fall before those of ``start``, also for accounts that
    open after ``as_of``. ``january_start=True``
    reads every start date as if it fell in January of its year (the figures
    of a date pattern that parsed minutes where the month belongs).
    """
    s = F.col(start) if isinstance(start, str) else start
    if january_start:
        s = s - F.make_ym_interval(F.lit(0), F.month(s) - 1)
    end = ntz_literal(as_of_value(as_of))
    months = 12 * (F.year(end) - F.year(s)) + F.month(end) - F.month(s)
    within_month = [F.struct(F.day(t), F.hour(t), F.minute(t), F.date_part(F.lit("second"), t)) for t in (end, s)]
    return (months - (within_month[0] < within_month[1]).cast("int")).cast("bigint")


def year_third(ts: Column | str) -> Column:
    """Four-month third of the year: '1' for Jan-Apr, '2' May-Aug, '3' Sep-Dec, '0' if unknown."""
    m = F.month(F.col(ts) if isinstance(ts, str) else ts)
    return (F.when(m.between(1, 4), "1").when(m.between(5, 8), "2")
            .when(m.between(9, 12), "3").otherwise("0"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) timestamp range of a calendar year, for pushdown-friendly filters."""
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
