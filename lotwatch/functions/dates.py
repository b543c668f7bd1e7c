"""Date arithmetic. No timestamps are involved, so results are independent of the time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    make_date,
    sequence,
    unix_date,
    when,
)

from lotwatch.functions.predicates import null_as_false


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("bigint")


def age_days(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, negative for future dates."""
    return days_between(date_col, lit(as_of))


def is_invalid_year_month(year: Column, month: Column) -> Column:
    """Check whether the year or month is out of range. Nulls do not count as invalid."""
    return null_as_false(~year.between(1000, 9999) | ~month.between(1, 12))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is null or invalid."""
    return when(~is_invalid_year_month(year, month), make_date(year, month, lit(1)))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, for month ranges and sequences."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_number(epoch_month: Column | str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return add_months(lit(date(1970, 1, 1)), epoch_month)


@dataclass(frozen=True)
class DateBuckets:
    """Buckets dates so that a range join can run as an equi-join.

    The range from ``before`` days before a date to ``after`` days after it spans at most two
    buckets, so every date in the range falls in one of them.
    """

    before: int
    after: int

    def of(self, date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / (self.before + self.after + 1))

    def around(self, date_col: Column | str) -> Column:
        start = date_sub(date_col, self.before)
        end = date_add(date_col, self.after)
        return sequence(self.of(start), self.of(end))
