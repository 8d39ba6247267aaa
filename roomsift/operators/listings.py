"""Portal listing operators: room records, numeric parsing and broker screening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, with_columns_evaluated_once
from roomsift.functions.dates import format_date
from roomsift.functions.numbers import (
    PROPERTIES,
    parse_bedroom_count,
    parse_leading_decimal,
    parse_leading_integer,
    get_listing_property,
    extract_price_digits,
    price_value,
)
from roomsift.functions.rules import Rules
from roomsift.functions.urls import extract_profile_id_from_onclick
from roomsift.operators.groups import last_per_key
from roomsift.operators.joins import lookup
from roomsift.operators.pagination import FETCH_ORDER, get_latest_fetches

# The thirteen columns of a room record, in export order.
ROOM_COLUMNS = (
    "date",
    "condo_name",
    "building",
    "floor",
    "area",
    "bedroom",
    "bathroom",
    "price",
    "phone",
    "owner",
    "room_number",
    "line_id",
    "url",
)
MANUAL_ENTRY_COLUMNS = ("building", "phone", "room_number", "line_id")
NUMBER_COLUMNS = ("price_value", "area_sqm", "floor_no", "bedrooms", "bathrooms")

REJECTED_OUTCOMES = (
    "rejected_name",
    "rejected_fragment",
    "rejected_text",
    "rejected_profile",
)
KEPT_OUTCOMES = ("kept_by_title", "kept")


def current_listings(details: DataFrame) -> DataFrame:
    """Return the latest fetch of each page per run, if that fetch contains a listing."""
    return get_latest_fetches(details).filter("has_detail")


def with_room_record(listings: DataFrame) -> DataFrame:
    """Add the room record columns and an ``incomplete`` flag, set if any scraped field is null."""
    scraped_columns = ("condo_name", "owner", "price", *PROPERTIES)
    return listings.withColumns(
        {
            "date": format_date("fetched_at"),
            "price": extract_price_digits("price_text"),
            **{name: get_listing_property("properties", name) for name in PROPERTIES},
            **dict.fromkeys(MANUAL_ENTRY_COLUMNS, F.expr("CAST(NULL AS string)")),
        }
    ).withColumn(
        "incomplete", F.expr(" OR ".join(f"{name} IS NULL" for name in scraped_columns))
    )


def with_numeric_columns(listings: DataFrame, *columns: str) -> DataFrame:
    """Parse the price and property text into the given ``columns`` (default: all ``NUMBER_COLUMNS``)."""
    area, floor, bedroom, bathroom = (
        get_listing_property("properties", name) for name in PROPERTIES
    )
    numeric_exprs = {
        "price_value": price_value("price_text"),
        "area_sqm": parse_leading_decimal(area),
        "floor_no": parse_leading_integer(floor),
        "bedrooms": parse_bedroom_count(bedroom),
        "bathrooms": parse_leading_integer(bathroom),
    }
    return with_columns_evaluated_once(
        listings, **{name: numeric_exprs[name] for name in columns or numeric_exprs}
    )


def with_profile(listings: DataFrame, profiles: DataFrame, rules: Rules) -> DataFrame:
    """Add ``profile_id``, ``profile_found`` and ``agent_profile`` from the same run's profiles.

    A missing or empty profile does not mark the poster as a broker.
    """
    classified_profiles = profiles.select(
        "run_id",
        "profile_id",
        *FETCH_ORDER,
        rules.is_broker_profile("profile_text").alias("agent_profile"),
    )
    latest_profiles = get_latest_fetches(classified_profiles, "profile_id").drop(
        *FETCH_ORDER
    )
    keyed_listings = listings.withColumn(
        "profile_id", extract_profile_id_from_onclick("onclick")
    )
    return lookup(
        keyed_listings, latest_profiles, ["run_id", "profile_id"], "left"
    ).withColumns(
        {
            "profile_found": F.isnotnull("agent_profile"),
            "agent_profile": F.expr("nvl(agent_profile, false)"),
        }
    )


def screen_listings(details: DataFrame, profiles: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest fetch of each listing page per run, with its screening ``outcome``.

    The outcome is "no_detail" or one of ``KEPT_OUTCOMES`` or ``REJECTED_OUTCOMES``. An owner phrase
    in the title takes precedence. Otherwise the poster's name, the text and the profile are checked
    in that order. Text rules run before the shuffle, so the text itself never needs to be shuffled.
    """
    outcome = (
        F.when(F.expr("NOT has_detail"), "no_detail")
        .when(rules.is_owner_title("title"), "kept_by_title")
        .when(rules.is_broker_name("owner"), "rejected_name")
        .when(rules.has_broker_fragment("owner"), "rejected_fragment")
        .when(rules.is_broker_text("content"), "rejected_text")
    )
    pages = get_latest_fetches(details.withColumn("outcome", outcome))
    return with_profile(pages, profiles, rules).withColumn(
        "outcome", F.expr("nvl(outcome, if(agent_profile, 'rejected_profile', 'kept'))")
    )


def find_shared_units(details: DataFrame) -> DataFrame:
    """Return current listings of units advertised by multiple posters, with their price markup.

    A unit is identified by condo, floor, area and bedroom count. Per-unit aggregates are joined
    back to the listings, which avoids a pairwise self-join.
    """
    unit_keys = ["condo_name", "floor_no", "area_sqm", "bedrooms"]
    active_listings = last_per_key(details, ["url"], FETCH_ORDER).filter("has_detail")
    listings = with_numeric_columns(
        active_listings, "price_value", *unit_keys[1:]
    ).dropna(subset=["owner", *unit_keys])
    shared_units = (
        listings.groupBy(*unit_keys)
        .agg(
            *alias_columns(
                unit_url="min(url)",
                posters="count(DISTINCT owner)",
                lowest_price="min(nullif(price_value, 0))",
            )
        )
        .filter("posters > 1")
    )
    return lookup(listings, shared_units, unit_keys).selectExpr(
        "url",
        "unit_url",
        "owner",
        "posters",
        "price_value",
        "lowest_price",
        "nullif(price_value, 0) - lowest_price AS markup",
    )
