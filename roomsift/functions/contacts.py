"""Extract phone numbers and LINE ids from ad text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PHONE = r"(?<![0-9])0[0-9]{2}[- ]?[0-9]{3}[- ]?[0-9]{4}(?![0-9])"
_LINE_ID = r"(?<![a-z])line(?: id)? *+: *+(@?[a-z0-9._-]++)"


def extract_phones(text: Column | str) -> Column:
    """Extract distinct ten-digit phone numbers, sorted and with separators removed."""
    raw_numbers = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PHONE), 0)
    return _sorted_distinct(
        F.transform(raw_numbers, lambda number: F.translate(number, "- ", ""))
    )


def extract_line_ids(text: Column | str) -> Column:
    """Extract distinct LINE ids, sorted and lowercased."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return _sorted_distinct(F.regexp_extract_all(lowercase_text, F.lit(_LINE_ID), 1))


def _sorted_distinct(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values))
