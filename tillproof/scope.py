"""Date range, brand and load time filters that define the scope of a job."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit


def parse_day(day: str | int) -> date:
    """Parse a yyyyMMdd date key, raising ``ValueError`` if it is invalid."""
    match = re.fullmatch(r"([1-9][0-9]{3})([0-9]{2})([0-9]{2})", str(day))
    if match is None:
        raise ValueError(f"{day!r} is not a day of the form yyyyMMdd")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{day!r} is not a day of the calendar: {error}") from None


def day_key(day: date) -> int:
    """Convert a date to an integer yyyyMMdd key."""
    return day.year * 10_000 + day.month * 100 + day.day


@dataclass(frozen=True)
class Scope:
    """An inclusive date range and a brand to filter on. ``None`` disables that filter."""

    days: tuple[date, date] | None = None
    brand: str | None = None

    @classmethod
    def between(
        cls, first_day: str | int, last_day: str | int, brand: str | None = None
    ) -> Scope:
        """Create a scope between two yyyyMMdd keys, inclusive. A reversed range is empty."""
        return cls((parse_day(first_day), parse_day(last_day)), brand)

    @classmethod
    def day(cls, day: str | int, brand: str | None = None) -> Scope:
        """Create a scope for a single day, given as yyyyMMdd."""
        return cls.between(day, day, brand)

    @classmethod
    def of(
        cls,
        brand: str | None = None,
        first_day: str | None = None,
        last_day: str | None = None,
    ) -> Scope:
        """Create a scope from optional bounds: all days if neither, one day if only the first."""
        if first_day is None:
            if last_day is not None:
                raise ValueError("a last day needs a first day")
            return cls(brand=brand)
        return cls.between(
            first_day, first_day if last_day is None else last_day, brand
        )

    def all_days(self) -> Scope:
        """Return a copy without the date filter, for jobs that need data outside the range."""
        return Scope(brand=self.brand)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame to this scope.

        Dates are filtered on ``trans_date`` if present and on ``date_skey`` otherwise, so the
        predicate uses a stored column and is pushed down to the scan.
        """
        if self.brand is not None:
            df = df.filter(col("brand") == self.brand)
        if self.days is None:
            return df
        if "trans_date" in df.columns:
            return df.filter(col("trans_date").between(*self.days))
        return df.filter(col("date_skey").between(*map(day_key, self.days)))


@dataclass(frozen=True)
class LoadWindow:
    """A half-open interval ``[since, until)`` of timezone-naive warehouse load times.

    ``None`` leaves that end unbounded. Rows with a null load time count as loaded first.
    """

    since: datetime | None = None
    until: datetime | None = None

    def select(self, warehouse_df: DataFrame) -> DataFrame:
        """Filter to the rows loaded within this window."""

        def is_loaded_since(timestamp: datetime) -> Column:
            return col("create_date") >= lit(timestamp.isoformat()).cast(
                "timestamp_ntz"
            )

        if self.since is not None:
            warehouse_df = warehouse_df.filter(is_loaded_since(self.since))
        if self.until is not None:
            warehouse_df = warehouse_df.filter(
                ~is_loaded_since(self.until) | isnull("create_date")
            )
        return warehouse_df


FULL_SCOPE = Scope()
ALL_LOADS = LoadWindow()
