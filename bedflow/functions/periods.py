"""Calendar helpers: day, week, month, year and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December, as shown in the monthly reports.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_date(ts) -> Column:
    """Calendar date of a wall-clock timestamp (time of day dropped)."""
    return as_col(ts).cast("date")


def month_start(day) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_col(day), "month")


def week_start(day) -> Column:
    """Monday of the week of a date."""
    return F.trunc(as_col(day), "week")


def year_of(day) -> Column:
    return F.year(as_col(day))


def month_of(day) -> Column:
    return F.month(as_col(day))


def year_month_label(day) -> Column:
    """Text such as ``2022-03``."""
    return F.date_format(as_col(day), "yyyy-MM")


def month_name(number) -> Column:
    """Portuguese month name of a month number 1-12; NULL otherwise."""
    names = F.create_map(*[x for i, n in enumerate(MONTH_NAMES, 1) for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(names, as_col(number).cast("int"))


def date_range_filter(df, day, start: str, end: str):
    """Rows whose date lies in ``[start, end]``, both ends included."""
    return df.filter(as_col(day).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
