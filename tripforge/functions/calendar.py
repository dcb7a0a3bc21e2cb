"""Calendar attributes of a pickup time, read as local wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Col = Column | str


def _c(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(ts: Col) -> Column:
    """Calendar year as BIGINT."""
    return F.year(_c(ts)).cast("bigint")


def month_of(ts: Col) -> Column:
    """Month 1-12 as BIGINT."""
    return F.month(_c(ts)).cast("bigint")


def date_of(ts: Col) -> Column:
    """Calendar date of a timestamp without any zone conversion."""
    return F.to_date(_c(ts))


def day_of_week(ts: Col) -> Column:
    """Monday 0 through Sunday 6, as BIGINT."""
    return F.weekday(_c(ts)).cast("bigint")


def holiday_flag(month: Col) -> Column:
    """'Holiday' for every December day, 'Regular' otherwise (also for a missing month)."""
    return F.when(_c(month) == 12, F.lit("Holiday")).otherwise(F.lit("Regular"))


def pickup_time(value: Col) -> Column:
    """A pickup time as local wall-clock TIMESTAMP_NTZ. Text is parsed as
    written; under ANSI mode a value that is not a time fails the query, as a
    file with an unreadable pickup time should not be half-summarised."""
    return _c(value).cast("timestamp_ntz")
