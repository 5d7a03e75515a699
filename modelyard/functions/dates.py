"""Calendar features, the promotion calendar, and month and timestamp formatting."""

from __future__ import annotations

import math
import operator
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yearly promotions, as (month, first day, last day).
SPECIAL_EVENTS = ((5, 8, 14), (11, 20, 27), (12, 15, 25))

# Rule-based demand model: base units, daily growth, and offsets for Monday..Sunday and January..December.
BASE_DEMAND = 200
DAILY_GROWTH = Decimal("0.15")
WEEKDAY_EFFECTS = (-20, -10, 0, 10, 30, 40, 15)
MONTH_EFFECTS = (-30, -15, 0, 5, 15, -10, -15, -5, 10, 15, 30, 50)

EPOCH = "1970-01-01"
MICROSECONDS_PER_MINUTE = 60_000_000

# Timestamp format of batch ids and model directories, in Spark and Python syntax.
SPARK_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
PYTHON_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the weekday (Monday is 0), month, and 0/1 flags for weekends and promotions."""
    event_conditions = (
        (F.month(day) == month) & F.dayofmonth(day).between(first_day, last_day)
        for month, first_day, last_day in SPECIAL_EVENTS
    )
    return {
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
        "is_special_event": reduce(operator.or_, event_conditions).cast("int"),
    }


def expected_demand(day: Column, days_since_start: Column) -> dict[str, Column]:
    """Return the rule-based daily demand and its components. Decimal arithmetic keeps rounding ties exact."""
    trend = days_since_start * F.lit(DAILY_GROWTH)
    weekday_effect = F.get(F.lit(list(WEEKDAY_EFFECTS)), F.weekday(day))
    month_effect = F.get(F.lit(list(MONTH_EFFECTS)), F.month(day) - 1)
    return {
        "trend": trend.cast("double"),
        "weekday_effect": weekday_effect,
        "month_effect": month_effect,
        "expected_units": round_to_count(
            trend + BASE_DEMAND + weekday_effect + month_effect
        ),
    }


def round_to_count(amount: Column) -> Column:
    """Round half to even to the nearest integer, clipping negative values to 0."""
    return F.when(amount < 0, 0).otherwise(F.bround(amount).cast("int"))


def seasonal_temperature(day: Column) -> Column:
    """Return the seasonal temperature: a yearly cosine with a mean of 22 degrees and a low of 12 on January 15."""
    return 22 - 10 * F.cos(2 * math.pi * (F.dayofyear(day) - 15) / 365)


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds between two TIMESTAMP_NTZ values, independent of the session time zone."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def shift_month(month: Column, months: int) -> Column:
    """Add ``months`` to a ``yyyy-MM`` string."""
    return F.date_format(F.add_months(F.to_date(month, "yyyy-MM"), months), "yyyy-MM")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for batch ids and model timestamps. ``date_format`` would shift it at a DST transition."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def parse_timestamp(timestamp_str: Column) -> Column:
    """Parse a batch id or model timestamp as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(timestamp_str, F.lit(SPARK_TIMESTAMP_FORMAT))


def format_year_month(year: int, month: int) -> str:
    """Format a year and month as ``yyyy-MM``."""
    return date(year, month, 1).isoformat()[:7]


def next_month(month: str) -> str:
    """Return the next month as ``yyyy-MM``, rolling over from December to January."""
    next_month_date = date.fromisoformat(f"{month}-01") + timedelta(days=31)
    return format_year_month(next_month_date.year, next_month_date.month)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, independent of the session time zone."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
