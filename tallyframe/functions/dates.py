"""Calendar arithmetic on dates, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(ts.cast("date"), "month")


def iso_week_monday(ts: Column) -> Column:
    """Monday of the ISO week of a date or timestamp."""
    return F.date_trunc("week", ts.cast("timestamp_ntz")).cast("date")


def add_whole_days(start: Column, days: Column) -> Column:
    """``start`` plus the whole days of a possibly fractional duration; NULL if it is."""
    return F.date_add(start.cast("date"), days.cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Calendar date of ISO text ``YYYY-MM-DD HH:MM:SS``; NULL when it is not such text."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("date")


def calendar_months(start: Column, as_of: Column) -> Column:
    """Completed calendar months from ``start`` to ``as_of``.

    A month is complete once the day of month is reached again, so 31 January to
    28 February is 0 months (unlike ``months_between``). Negative for future dates.
    """
    s, e = start.cast("date"), as_of.cast("date")
    months = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def full_month_field(start: Column, as_of: Column) -> Column:
    """The month field of the calendar age from ``start`` to ``as_of``.

    With m completed months, the value is m mod 12 when m > 1, or when m = 1 and the
    days of month differ; otherwise 0, also for NULL dates.
    """
    m = calendar_months(start, as_of)
    days_differ = F.dayofmonth(start.cast("date")) != F.dayofmonth(as_of.cast("date"))
    counted = (m > 1) | ((m == 1) & days_differ)
    return F.when(counted, F.pmod(m, F.lit(12))).otherwise(F.lit(0)).cast("int")
