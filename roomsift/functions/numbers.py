"""Parse prices and sizes from listing text. Ambiguous values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsift.functions.text import normalize_digits, property_form

# Listing property fields, in the portal's display order.
PROPERTIES = ("area", "floor", "bedroom", "bathroom")
STUDIO_WORDS = ("studio", "สตูดิโอ")

# A complete sequence of up to 12 digits. Longer ones are typos and would overflow sums.
_INTEGER_PATTERN = r"[0-9]{1,12}+(?![0-9])"


def get_listing_property(properties: Column | str, name: str) -> Column:
    """Return the named ``PROPERTIES`` field with padding removed, or null if the array is too short."""
    return property_form(F.get(properties, PROPERTIES.index(name)))


def extract_price_digits(price_text: Column | str) -> Column:
    """Keep only the digits and hyphens of a price, matching the room record format."""
    return F.regexp_replace(price_text, r"[^\p{Nd}-]", "")


def price_value(price_text: Column | str) -> Column:
    """Parse a price containing exactly one integer. Ranges, decimals and non-numeric text return null."""
    normalized = normalize_digits(F.replace(price_text, F.lit(",")))
    return F.regexp_extract(
        normalized, rf"\A[^0-9]*+({_INTEGER_PATTERN})[^0-9]*+\z", 1
    ).try_cast("long")


def parse_leading_integer(text: Column | str) -> Column:
    """Parse the integer at the start of the text, e.g. 12 for "12A"."""
    return F.regexp_extract(
        normalize_digits(text), rf"\A{_INTEGER_PATTERN}", 0
    ).try_cast("long")


def parse_leading_decimal(text: Column | str) -> Column:
    """Parse the number at the start of the text, including any fractional part."""
    pattern = rf"\A{_INTEGER_PATTERN}(?:\.{_INTEGER_PATTERN}|(?!\.[0-9]))"
    return F.regexp_extract(normalize_digits(text), pattern, 0).try_cast("double")


def parse_bedroom_count(text: Column | str) -> Column:
    """Parse the number of bedrooms, treating a studio as 0."""
    return F.when(F.lower(text).isin(*STUDIO_WORDS), 0).otherwise(
        parse_leading_integer(text)
    )


def extract_budget(text: Column | str) -> Column:
    """Extract the first amount that follows the English or Thai word for "budget"."""
    return price_value(
        F.regexp_extract(F.lower(text), "(?:budget|งบ) *+([0-9][0-9,]*+)", 1)
    )
