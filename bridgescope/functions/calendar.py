"""Calendar helpers: months as ``yyyy-MM`` text outside, integer indexes inside."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(ts) -> Column:
    """``yyyy-MM`` of a timestamp in the session zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(month) -> Column:
    """``year*12 + month`` of ``yyyy-MM`` text, so month differences are subtractions."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def month_index_of_ts(ts) -> Column:
    t = _col(ts)
    return F.year(t) * 12 + F.month(t)


def month_text_of_index(index) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    year = F.floor((i - 1) / 12).cast("int")
    month = (i - year * 12).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(month.cast("string"), 2, "0"))


def months_before(as_of: str, months: int) -> str:
    """``yyyy-MM`` of a date given as ``yyyy-MM-dd`` minus whole months (Python side)."""
    year, month = int(as_of[0:4]), int(as_of[5:7])
    index = year * 12 + (month - 1) - months
    return f"{index // 12:04d}-{index % 12 + 1:02d}"
