"""Example-based tests for the column expressions. All names and contacts are synthetic."""

import string
from datetime import date

import pytest
from pyspark.sql import functions as F

from roomsift.functions import contacts, dates, numbers, text, urls
from roomsift.functions.rules import SINGLE_OVERRIDE, Rules
from roomsift.operators.feed import with_stale_flag
from roomsift.operators.triage import segment
from tests.support import RULES, evaluate, make_dataframe

EXAMPLES = {
    "offer status": (
        lambda: RULES.offer_status("text"),
        {
            "Owner post, Co-Agent welcome": "agent",
            "Owner post. Welcome Co-agents": "agent",
            "NO AGENT please": "owner",
            "OWNER-POST": "owner",
            "เจ้าของปล่อยเอง": "owner",
            "near the reagent lab": "agent",
            "co-broke ok": "not sure",
            "." * 50_000 + "owner post": "owner",
            None: "not sure",
        },
    ),
    "single override": (
        lambda: RULES.offer_status("text", SINGLE_OVERRIDE),
        {
            "Owner post, Co-Agent welcome": "agent",
            "Owner post. Welcome Co-agents": "owner",
        },
    ),
    "no phrases at all": (
        lambda: Rules().offer_status("text", [""]),
        {"agent": "not sure", "": "not sure"},
    ),
    "name tests": (
        lambda: RULES.listed_by("text"),
        {
            "ACME Homes": "name",
            "acme homes ": None,
            "Best Re alty": "fragment",
            "real\tty": None,
            None: None,
        },
    ),
    "no names at all": (
        lambda: Rules().is_listed("text"),
        {"ann": False, "": False, None: False},
    ),
    "terms are literal": (
        lambda: text.contains_any("text", ["a.c", "^x", "]", "\\E", "&&", "😀"]),
        {
            "abc": False,
            "a.c": True,
            "x": False,
            "y^x": True,
            "[]": True,
            "\\E": True,
            "😀": True,
            "😁": False,
        },
    ),
    "names are literal": (
        lambda: text.lowercase_is_any("text", ["o'neil", "a\\n", "${spark.master}"]),
        {
            "O'Neil": True,
            "a\\n": True,
            "a\n": False,
            "${spark.master}": True,
            "local[*]": False,
        },
    ),
    "titles keep their case": (
        lambda: RULES.is_owner_title("text"),
        {"owner post 1BR": True, "Owner Post 1BR": False, None: False},
    ),
    "first non-empty text": (
        lambda: text.first_non_empty("text", F.lit("b")),
        {"": "b", None: "b", " ": " "},
    ),
    "price digits": (
        lambda: numbers.extract_price_digits("text"),
        {
            "฿12,000 /ด.": "12000",
            "12,500.50": "1250050",
            "9,000-12,000": "9000-12000",
            "฿๙": "๙",
            "ask": "",
        },
    ),
    "price value": (
        lambda: numbers.price_value("text"),
        {"฿๑๒,๐๐๐": 12000, "9,000.-": 9000, "0": 0}
        | dict.fromkeys(["12,500.50", "9-12", "1" * 13, ""]),
    ),
    "area": (
        lambda: numbers.parse_leading_decimal("text"),
        {
            "28.5sqm": 28.5,
            "28.": 28.0,
            "๓๐": 30.0,
            ".5": None,
            "1" * 13: None,
            "1." + "1" * 13: None,
        },
    ),
    "bedrooms": (
        lambda: numbers.parse_bedroom_count("text"),
        {"2bed": 2, "Studio": 0, "สตูดิโอ": 0, "studios": None, None: None},
    ),
    "budget": (
        lambda: numbers.extract_budget("text"),
        {
            "Budget 9,000, or 12000": 9000,
            "budget low, งบ8000": 8000,
            "งบ " + "1" * 13: None,
            "9000": None,
        },
    ),
    "phones": (
        lambda: contacts.extract_phones("text"),
        {
            "000 111 3333, 000-111-2222, 0001112222": ["0001112222", "0001113333"],
            "000-111-22223 10001112222 000--111-2222": [],
            None: [],
        },
    ),
    "chat ids": (
        lambda: contacts.extract_line_ids("text"),
        {
            "LINE ID : @Ex.a_1, ไลน์line:ex-b": ["@ex.a_1", "ex-b"],
            "online: yes, line: @": [],
            None: [],
        },
    ),
    "profile id": (
        lambda: urls.extract_profile_id_from_onclick("text"),
        {"x(); gotoReviewpage('042');": "042", "gotoReviewpage('')": None, None: None},
    ),
    "photos": (
        lambda: urls.is_photo_url(F.col("text")),
        {
            "https://x/a.jpg": True,
            "https://x/Profile.jpg": True,
            "https://x/emoji/1": False,
            "data:x": False,
        },
    ),
    "strict days": (
        lambda: dates.parse_date("text"),
        {
            "29/02/2024": date(2024, 2, 29),
            "29/02/2025": None,
            "1/2/2025": None,
            "01/02/2025\n": None,
        },
    ),
    "durations": (
        lambda: dates.format_duration(F.col("text").cast("long")),
        {"0": "0:00:00", "3599": "0:59:59", "90061": "25:01:01"},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_examples(spark, name):
    build_expr, expected = EXAMPLES[name]
    assert evaluate(spark, build_expr(), expected) == expected


def test_special_characters_in_terms_match_literally(spark):
    terms = [
        f"<{token}{token}>"
        for token in [*string.punctuation, *"\0\t\n\r😀", "\\%", "\\u0041", "/*", ":p"]
    ]
    predicates = F.array(
        text.lowercase_is_any("text", terms),
        text.contains_any("text", terms),
        text.first_matching_tier(F.col("text"), [("hit", terms)]).isNotNull(),
    )
    expected = dict.fromkeys(terms, [True] * 3) | dict.fromkeys(
        ["<aa>", "<%>", '<">', "<>"], [False] * 3
    )
    assert evaluate(spark, predicates, expected) == expected


def test_parses_date_labels_relative_to_noon_on_10_march(spark):
    today = ("10/03/2025", date(2025, 3, 10), False)
    expected = {
        None: today,
        "": today,
        "5 มกราคม 2024": ("05/01/2024", date(2024, 1, 5), True),
        "๕ มกราคม\n๒๐๒๔": ("05/01/2024", date(2024, 1, 5), True),
        "5 มกราคม เวลา 10:30 น.": ("05/01/2025", date(2025, 1, 5), True),
        "1 x, 005 มกราคม 20245": ("05/01/2024", date(2024, 1, 5), True),
        "28 ธันวาคม": ("28/12/2025", date(2025, 12, 28), False),
        "5 มกราคม 2568": ("05/01/2568", date(2568, 1, 5), False),
        "31 กุมภาพันธ์ 2025": ("31/02/2025", None, False),
        "9" * 30 + " มกราคม": ("9" * 30 + "/01/2025", None, False),
        "5 ม.ค. 2024": today,
        "5 มกราคม,มีนาคม": today,
        "4วัน": ("06/03/2025", date(2025, 3, 6), False),
        "5วัน": ("05/03/2025", date(2025, 3, 5), True),
        "9" * 30 + "วัน": (None, None, False),
        "3 วัน": today,
        "2 สัปดาห์": today,
    }
    sightings = make_dataframe(
        spark, "feed_sightings", [{"date_label": label} for label in expected]
    )
    rows = with_stale_flag(sightings, days_limit=5).collect()
    assert {
        row.date_label: (row.date, row.post_date, row.stale) for row in rows
    } == expected


def test_length_counts_code_points(spark):
    expected = {
        None: "seeker",
        "": "seeker",
        "😀" * 150: "seeker",
        "ก" * 150: "seeker",
        " " * 151: "renter",
    }
    posts = make_dataframe(
        spark, "saved_posts", [{"content": content} for content in expected]
    )
    assert dict(posts.select("content", segment()).collect()) == expected
