"""Extract room attributes from Thai and English ads. Patterns expect ``normalize_offer_text`` output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsift.functions.text import normalize_digits, empty_to_null

_NUMBER_START = r"(?<![0-9])(?<![0-9][.,])"
_COUNT = r"([0-9]{1,3})(?![0-9])"
# Require at least four digits to exclude small amounts such as water rates.
_AMOUNT = r"([1-9][0-9]{0,2}(?:,[0-9]{3})++|[1-9][0-9]{3,}+)(?![0-9]|,[0-9])"

# Regex patterns for each field, most reliable first. Group 1 captures the value.
FIELD_PATTERNS = {
    "building": (
        r"(?:\b(?:building|tower|bldg\.?) +|(?:ตึก|อาคาร) *)([a-z][0-9]?|[0-9]{1,2})(?![a-z0-9])",
    ),
    "floor": (
        rf"{_NUMBER_START}{_COUNT}(?:st|nd|rd|th) +(?:floor|fl\b)",
        rf"(?:\b(?:floor|level|fl\.)|ชั้น(?:ที่)?) *:? *{_COUNT}",
    ),
    "area": (
        rf"{_NUMBER_START}([0-9]{{1,4}}(?:\.[0-9]+)?) *(?:sq\.? ?m|m2|m²|ตารางเมตร|ตร\.? ?ม)",
    ),
    "bedrooms": (
        rf"{_NUMBER_START}{_COUNT}[ -]*(?:bed(?:room)?s?\b|br\b|(?:ห้อง)?นอน)",
    ),
    "bathrooms": (rf"{_NUMBER_START}{_COUNT}[ -]*(?:bath(?:room)?s?\b|(?:ห้อง)?น้ำ)",),
    "rent": (
        rf"(?:\b(?:rent|rental|asking)|ค่าเช่า|รายเดือน|เดือนละ) *:? *฿? *{_AMOUNT}",
        rf"{_NUMBER_START}{_AMOUNT} *(?:บาท|baht|thb|\.-)? *(?:monthly|(?:/|a|per|ต่อ) *(?:month|เดือน))",
        rf"฿ *{_AMOUNT}",
        rf"{_NUMBER_START}{_AMOUNT} *(?:บาท|baht|thb)",
    ),
}
_STUDIO = r"\bstudio\b|สตูดิโอ"


def normalize_offer_text(text: Column | str) -> Column:
    """Lowercase the text and convert Thai digits to ASCII."""
    return normalize_digits(F.lower(text))


def extract_room_attributes(text: Column | str) -> dict[str, Column]:
    """Extract building, floor, area, bedrooms, bathrooms and rent from an ad. Missing fields are null."""
    extracted = {
        field: F.coalesce(
            *(empty_to_null(F.regexp_extract(text, pattern, 1)) for pattern in patterns)
        )
        for field, patterns in FIELD_PATTERNS.items()
    }
    studio_bedrooms = F.when(F.rlike(text, F.lit(_STUDIO)), 0)
    return {
        "building": F.upper(extracted["building"]),
        "floor_no": extracted["floor"].cast("long"),
        "area_sqm": extracted["area"].cast("double"),
        "bedrooms": F.coalesce(extracted["bedrooms"].cast("long"), studio_bedrooms),
        "bathrooms": extracted["bathrooms"].cast("long"),
        "price_value": F.replace(extracted["rent"], F.lit(",")).try_cast("long"),
    }
