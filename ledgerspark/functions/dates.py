"""Date, calendar month and billing cycle expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.defaults import CYCLE_START_DAY

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EMAIL_DATE_PATTERN = r"(?i)(?<![0-9])[0-9]{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?!0000)[0-9]{4}(?![0-9])"


def leading_day(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def statement_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a space and a time. Return null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN + r"(?: |\z)"),
        F.substring(text, 1, 10).try_cast("date"),
    )


def mail_day(date_header: Column) -> Column:
    """Extract the sender's local date from an email Date header, ignoring time and zone. Return null if not found."""
    return F.try_to_date(
        F.regexp_substr(date_header, F.lit(_EMAIL_DATE_PATTERN)), "d MMM yyyy"
    )


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_key(day: Column) -> Column:
    """Format a date as a month key, e.g. ``2024-03``."""
    return F.substring(day.cast("string"), 1, 7)


def month_label(day: Column) -> Column:
    """Format a date as a month label, e.g. ``March 2024``."""
    return F.date_format(day, "MMMM yyyy")


def parse_month(text: Column) -> Column:
    """Parse a month key or label to the first day of that month, returning null if invalid."""
    return F.coalesce(F.try_to_date(text, "yyyy-MM"), F.try_to_date(text, "MMMM yyyy"))


def month_number(day: Column) -> Column:
    """Return a sequential month index in which January is 0 modulo 12."""
    return F.year(day) * 12 + F.month(day) - 1


def cycle_start(day: Column, start_day: int = CYCLE_START_DAY) -> Column:
    """Return the billing cycle start date: the latest ``start_day`` of a month on or before ``day``."""
    if not 1 <= start_day <= 28:
        raise ValueError(f"a billing cycle must start on day 1 to 28, not {start_day}")
    return F.date_add(month_start(F.date_sub(day, start_day - 1)), start_day - 1)
