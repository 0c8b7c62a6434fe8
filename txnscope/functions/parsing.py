"""Column functions that parse and derive the time fields of a payment line.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them raises on bad text, they give null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payment time: four-digit year, then month, day, hour, minute and second of
# one or two digits each, as "2024-3-7 9:5:01" or "2024-03-07 09:05:01".
WALLCLOCK_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
# A birth date: four-digit year, month and day of one or two digits.
DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def parse_wallclock(c: Column) -> Column:
    """Text to TIMESTAMP_NTZ, or null unless it names a real calendar date-time.

    The pattern fixes the layout (no time zone, no fraction, no spaces around);
    the cast to TIMESTAMP_NTZ then checks the calendar, giving null for a day,
    hour, minute or second that does not exist (February 30, 25:00, second 60).
    No time zone is involved, so no daylight-saving gap can shift a value. Both
    are single built-in expressions inside the scan's generated code.
    """
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def parse_birth_date(c: Column) -> Column:
    """Text to DATE, or null unless it names a real calendar date."""
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_valid_wallclock(c: Column) -> Column:
    """True when the text is a valid payment time (never null)."""
    return F.coalesce(parse_wallclock(c).isNotNull(), F.lit(False))


def is_valid_birth_date(c: Column) -> Column:
    """True when the text is null or a valid date (never null)."""
    return c.isNull() | F.coalesce(parse_birth_date(c).isNotNull(), F.lit(False))


def age_at(ts: Column, dob: Column) -> Column:
    """Age in years at payment: whole days since midnight of birth, floored, over 365.

    ``datediff`` of the payment's date and the birth date is exactly that floor,
    also when the birth date lies after the payment (a negative age). No leap-year
    correction, as the source analysis does.
    """
    return (F.datediff(F.to_date(ts), dob) / F.lit(365.0)).cast("double")


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def weekday_of(ts: Column) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")


def is_night(ts: Column) -> Column:
    """22:00:00 to 04:59:59, a range that wraps midnight."""
    h = F.hour(ts)
    return (h >= 22) | (h <= 4)
