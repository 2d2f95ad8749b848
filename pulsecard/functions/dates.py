"""Reporting windows and date expressions.

Window bounds are computed in Python, so they are pushed down to scans as literals for file pruning.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

# A fiscal year runs from July to June and is named for the year it ends in.
FISCAL_START_MONTH = 7

_ONE_DAY = timedelta(days=1)


def parse_day(day: date | str) -> date:
    """Parse a date in month/day/year or year-month-day format, dropping any time component."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    date_str = day.strip().partition(" ")[0]
    return datetime.strptime(
        date_str, "%m/%d/%Y" if "/" in date_str else "%Y-%m-%d"
    ).date()


def resolve_run_date(day: date | str | None) -> date:
    """Return the given run date, defaulting to today."""
    return date.today() if day is None else parse_day(day)


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of ``day``'s month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def last_of_month(day: date) -> date:
    """Return the last day of ``day``'s month."""
    return first_of_month(day, 1) - _ONE_DAY


def fiscal_year_of(day: date) -> int:
    """Return the fiscal year that contains ``day``."""
    return day.year + 1 if day.month >= FISCAL_START_MONTH else day.year


def recent_fiscal_years(day: date) -> tuple[int, int]:
    """Return the previous and current fiscal years as of ``day``."""
    return fiscal_year_of(day) - 1, fiscal_year_of(day)


def round_to_minute(timestamp: datetime) -> datetime:
    """Round ``timestamp`` half up to the nearest minute."""
    return (timestamp + timedelta(seconds=30)).replace(second=0, microsecond=0)


def timestamp_literal(timestamp: date | datetime | str) -> Column:
    """Return a literal unaffected by session or system time zones; a date maps to midnight."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(day, "month")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range; empty if ``end`` is before ``start``."""

    start: date
    end: date

    @classmethod
    def rolling(cls, run_date: date, months: int) -> "DateWindow":
        """Return a window covering the run date's full month and the preceding ``months``."""
        return cls(first_of_month(run_date, -months), last_of_month(run_date))

    @classmethod
    def to_date(cls, run_date: date, start: date) -> "DateWindow":
        """Return a window from ``start`` to the last complete day before the run date."""
        return cls(start, run_date - _ONE_DAY)

    @classmethod
    def since(cls, start: date) -> "DateWindow":
        """Return an open-ended window beginning at ``start``."""
        return cls(start, date.max)

    @classmethod
    def fiscal_year(cls, year: int) -> "DateWindow":
        """Return a window covering the twelve months of a fiscal year."""
        start = date(year - 1, FISCAL_START_MONTH, 1)
        return cls(start, first_of_month(start, 12) - _ONE_DAY)

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the window."""
        num_months = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [first_of_month(self.start, offset) for offset in range(num_months)]

    def holds(self, column: str) -> Column:
        """Return whether a date column falls within the window."""
        return col(column).between(self.start, self.end)


EMPTY_WINDOW = DateWindow(date(1970, 1, 2), date(1970, 1, 1))


def make_optional_window(
    start: date | str | None, end: date | str | None
) -> DateWindow | None:
    """Return the window between two dates, or ``None`` if neither is given."""
    if start is None and end is None:
        return None
    if start is None or end is None:
        raise ValueError("give both a start and an end date, or neither")
    return DateWindow(parse_day(start), parse_day(end))
