"""Date utilities, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    floor,
    least,
    lit,
    next_day,
    regexp_extract,
    unix_date,
    when,
)

# Lookback limits for the daily ingest, the backfill and the weekly RSI job.
INGEST_OVERLAP_DAYS = 7
BACKFILL_START = date(2020, 1, 1)
LOOKBACK_DAYS = 180


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def covers(self, column: str) -> Column:
        """Build a range predicate on a date column that Spark can push down to the scan."""
        predicate = lit(True)
        if self.first is not None:
            predicate &= col(column) >= lit(self.first)
        if self.last is not None:
            predicate &= col(column) <= lit(self.last)
        return predicate


ALL_DAYS = DateRange()


def ingest_range(run_date: date, backfill: bool = False) -> DateRange:
    """Return the date range to ingest. The run date is excluded because its bar is not final yet."""
    start_date = (
        BACKFILL_START if backfill else run_date - timedelta(days=INGEST_OVERLAP_DAYS)
    )
    return DateRange(start_date, run_date - timedelta(days=1))


def lookback_range(run_date: date, days: int | None = LOOKBACK_DAYS) -> DateRange:
    """Return a weekly run's lookback window, up to and including the run date. `days=None` means full history."""
    return DateRange(
        None if days is None else run_date - timedelta(days=days), run_date
    )


def week_ending(date_col: Column | str) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week. A Sunday maps to itself."""
    return next_day(date_sub(date_col, 1), "SUN")


def days_since_first_monday(date_col: Column | str) -> Column:
    """Return the number of days since Monday 0001-01-01, so every multiple of 7 starts a week."""
    return unix_date(date_col) + (date(1970, 1, 1) - date.min).days


def weekdays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day_index: Column) -> Column:
        return 5 * floor(day_index / 7) + least(day_index % 7, lit(5))

    start_index = days_since_first_monday(start_date)
    end_index = days_since_first_monday(end_date)
    return (
        count_weekdays_before(end_index) - count_weekdays_before(start_index + 1)
    ).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string, returning null for other formats and invalid dates."""
    return when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_leading_date(text: Column) -> Column:
    """Parse the date prefix of an ISO timestamp, ignoring its time and time zone."""
    return parse_date(regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0))


def epoch_seconds(date_col: Column | str) -> Column:
    """Convert a date to Unix seconds at midnight UTC."""
    return unix_date(date_col).cast("bigint") * 86_400


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
