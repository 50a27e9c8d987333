"""Calendar date range and SQL expression builders for dates and yyyyMMdd date keys."""

from datetime import date

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1


def in_calendar(date_expr: str) -> str:
    """Check whether a date is within the calendar range."""
    return f"({date_expr} BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}')"


def to_date_key(date_expr: str) -> str:
    """Convert a date to an integer yyyyMMdd key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def date_key_between(
    key: str, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> str:
    """Build an inclusive range filter on a date key that supports Parquet predicate pushdown."""
    return f"({key} >= {start:%Y%m%d} AND {key} <= {end:%Y%m%d})"


def from_date_key(key: str) -> str:
    """Convert a date key to a date; null for invalid or out-of-range keys such as 0, 20230230 or 20310101."""
    midnight = f"try_make_timestamp_ntz(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100, 0, 0, 0)"
    return f"IF({date_key_between(key)}, date({midnight}), NULL)"


def calendar_month_diff(start: str, end: str) -> str:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"
