"""Date and duration helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsift.functions.text import normalize_digits

DATE_FORMAT = "dd/MM/yyyy"

# Full Thai month names, January to December.
THAI_MONTHS = (
    "มกราคม",
    "กุมภาพันธ์",
    "มีนาคม",
    "เมษายน",
    "พฤษภาคม",
    "มิถุนายน",
    "กรกฎาคม",
    "สิงหาคม",
    "กันยายน",
    "ตุลาคม",
    "พฤศจิกายน",
    "ธันวาคม",
)

# Date label formats in priority order: day, month and year; day and month; days ago.
_DATE_LABEL_FORMATS = (
    r"([0-9]++)\s++(\S++)\s++([0-9]{4})",
    r"([0-9]++)\s++(\S++)",
    r"([0-9]++)วัน",
)
_DATE_LABEL_PATTERN = (
    r"(?sU)\A(?:"
    + "|".join(rf".*?(?<![0-9]){pattern}" for pattern in _DATE_LABEL_FORMATS)
    + r")?.*"
)


def parse_date_label(label: Column | str) -> Column:
    """Parse a date label into the array (day, month name, year, days ago). Missing parts are empty.

    All parts come from the highest-priority format that matches anywhere in the label. So "3 วัน",
    with a space, parses as a day and an invalid month name, while "3วัน" means three days ago.
    """
    text = normalize_digits(F.coalesce(label, F.lit("")))
    return F.split(F.regexp_replace(text, _DATE_LABEL_PATTERN, "$1$4 $2$5 $3 $6"), " ")


def month_number(month_name: Column | str) -> Column:
    """Return the month number (1-12) for a full Thai month name, or 0 if unrecognized."""
    return F.find_in_set(month_name, F.lit(",".join(THAI_MONTHS)))


def format_date(timestamp: Column | str) -> Column:
    """Format a date or timestamp as dd/MM/yyyy."""
    return F.date_format(F.to_date(timestamp), DATE_FORMAT)


def parse_date(text: Column | str) -> Column:
    """Parse a strict dd/MM/yyyy string, returning null if it is malformed or not a valid date."""
    is_well_formed = F.rlike(text, F.lit(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"))
    year = F.substring(text, 7, 4)
    month = F.substring(text, 4, 2)
    day = F.substring(text, 1, 2)
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def is_stale(date: Column, now: Column, max_age_days: Column | int) -> Column:
    """Check whether the start of ``date`` is more than ``max_age_days`` before ``now``. False for null."""
    cutoff = now - F.make_dt_interval(F.lit(max_age_days))
    return F.coalesce(date.cast("timestamp_ntz") < cutoff, F.lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("long")


def format_duration(seconds: Column) -> Column:
    """Format seconds as H:MM:SS. Hours do not wrap at 24."""
    hours = F.floor(seconds / 3600)
    minutes = F.floor(seconds / 60) % 60
    return F.format_string("%d:%02d:%02d", hours, minutes, seconds % 60)
