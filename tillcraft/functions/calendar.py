"""Calendar labels derived from a sale time, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c: str | Column) -> Column:
    """``yyyy-MM``, e.g. ``2017-03``."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_label(c: str | Column) -> Column:
    """``Q1`` .. ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(_col(c)).cast("string"))


def day_type(c: str | Column) -> Column:
    """``Weekday`` for Monday to Friday, else ``Weekend`` (also for NULL)."""
    return F.when(F.weekday(_col(c)) < 5, F.lit("Weekday")).otherwise(F.lit("Weekend"))


def season(c: str | Column) -> Column:
    """Meteorological season of the month; NULL for a NULL date."""
    m = F.month(_col(c))
    return (F.when(m.isin(12, 1, 2), F.lit("Winter"))
            .when(m.isin(3, 4, 5), F.lit("Spring"))
            .when(m.isin(6, 7, 8), F.lit("Summer"))
            .when(m.isin(9, 10, 11), F.lit("Fall")))


def half_year(c: str | Column) -> Column:
    """``H1`` for January to June, else ``H2`` (also for NULL)."""
    return F.when(F.month(_col(c)).between(1, 6), F.lit("H1")).otherwise(F.lit("H2"))


def day_name(c: str | Column) -> Column:
    """Full English day name, ``Monday`` .. ``Sunday``."""
    return F.date_format(_col(c), "EEEE")
