"""Business dates and timestamp arithmetic.

All timestamps are ``timestamp_ntz``, and nothing here depends on the session time zone.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import batched
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_add,
    date_sub,
    datediff,
    least,
    lit,
    pmod,
    substring_index,
)

SHOP_TIMEZONE = "-03:00"


def local_now(zone: str = SHOP_TIMEZONE) -> datetime:
    """Return the shop's current local time as a naive datetime, truncated to seconds."""
    tz = datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)
    return datetime.now(tz).replace(tzinfo=None, microsecond=0)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Unlike ``lit``, this applies no time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc(local_time: Column, zone: str = SHOP_TIMEZONE) -> Column:
    return convert_timezone(lit(zone), lit("UTC"), local_time)


def created_between(
    start: datetime, end: datetime, zone: str = SHOP_TIMEZONE
) -> Column:
    """Check whether ``created_utc`` is in ``[start, end)``, with both bounds given in the shop's local time."""
    start_utc, end_utc = (to_utc(time_literal(bound), zone) for bound in (start, end))
    return (col("created_utc") >= start_utc) & (col("created_utc") < end_utc)


def business_day(utc_time: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    """Convert a UTC timestamp to the shop's local date. ``zone`` is an offset or a region name."""
    return convert_timezone(lit("UTC"), lit(zone), utc_time).cast("date")


def is_in_days(
    days: Collection[date | None], date_col: str = "business_date"
) -> Column:
    """Check whether ``date_col`` is in ``days``, where ``None`` matches null dates."""
    matches_date = col(date_col).isin(sorted(filter(None, days)))
    return matches_date | col(date_col).isNull() if None in days else matches_date


def format_timestamp(timestamp_col: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, this applies no time zone conversion."""
    return substring_index(col(timestamp_col).cast("string"), ".", 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of business dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def single(cls, day: date) -> "DayRange":
        return cls(day, day)

    @classmethod
    def lookback(cls, today: date, num_days: int) -> "DayRange":
        """Return the range of ``num_days`` full days before ``today``."""
        return cls(today - timedelta(num_days), today - timedelta(1))

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def contains(self, date_col: str = "business_date") -> Column:
        return col(date_col).between(self.first, self.last)

    def batches(self, batch_days: int) -> list["DayRange"]:
        """Split the range into batches of ``batch_days`` days. The last batch may be shorter."""
        return [
            DayRange(batch[0], batch[-1]) for batch in batched(self.days(), batch_days)
        ]

    def batch_bounds(
        self, batch_days: int, date_col: Column | str = "business_date"
    ) -> tuple[Column, Column]:
        """Return the first and last date of the batch containing ``date_col``. The last batch may be shorter."""
        if batch_days < 1:
            raise ValueError("a batch holds at least one day")
        start = date_sub(
            date_col, pmod(datediff(date_col, lit(self.first)), lit(batch_days))
        )
        return start, least(date_add(start, batch_days - 1), lit(self.last))
