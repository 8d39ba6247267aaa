"""Post and listing aggregates across runs, designed so that batches can be merged in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.rules import Rules
from roomsift.operators.feed import HAS_LINK
from roomsift.operators.groups import (
    SkewAwareWindow,
    max_preceding,
    last_per_key,
    min_following,
    running_row_number,
)
from roomsift.operators.listings import with_numeric_columns
from roomsift.operators.triage import triage

POST_ENTRY_SCHEMA = """
    post_link string, first_saved_at timestamp_ntz, last_saved_at timestamp_ntz,
    times_saved bigint, row_id bigint, group_id string, author string, content string,
    segment string, status string"""
LISTING_ENTRY_SCHEMA = """
    url string, first_seen_at timestamp_ntz, runs bigint,
    last_fetch struct<fetched_at timestamp_ntz, fetch_id bigint, has_detail boolean>,
    last_listing struct<fetched_at timestamp_ntz, fetch_id bigint,
                        title string, owner string, condo_name string, price_text string>"""
PRICE_READING_SCHEMA = (
    "url string, fetched_at timestamp_ntz, fetch_id bigint, price_value bigint"
)
PRICE_VERSION_SCHEMA = """
    url string, version bigint, price_value bigint, valid_from timestamp_ntz,
    valid_to timestamp_ntz, price_change bigint"""

_LISTING_VALUE_COLUMNS = ("title", "owner", "condo_name", "price_text")


def post_entries(posts: DataFrame, rules: Rules) -> DataFrame:
    """Build one catalogue entry per link in a batch. Only the latest text of each link is triaged."""
    raw_entries = posts.filter(HAS_LINK).selectExpr(
        "post_link",
        "saved_at AS first_saved_at",
        "saved_at AS last_saved_at",
        "1L AS times_saved",
        "row_id",
        "group_id",
        "author",
        "content",
    )
    return triage(merge_post_entries(raw_entries), rules)


def merge_post_entries(entries: DataFrame) -> DataFrame:
    """Merge entries by link, aggregating timestamps and counts and taking other values from the latest."""
    summary_columns = ("post_link", "first_saved_at", "last_saved_at", "times_saved")
    value_columns_sql = ", ".join(
        column for column in entries.columns if column not in summary_columns
    )
    return (
        entries.groupBy("post_link")
        .agg(
            *alias_columns(
                first_saved_at="min(first_saved_at)",
                last_saved_at="max(last_saved_at)",
                times_saved="sum(times_saved)",
                latest=f"max_by(struct({value_columns_sql}), struct(last_saved_at, row_id))",
            )
        )
        .select(*summary_columns, "latest.*")
    )


def listing_entries(details: DataFrame) -> DataFrame:
    """Build one catalogue entry per URL from a batch of complete runs."""
    run_entries = details.groupBy("url", "run_id").agg(
        *alias_columns(
            first_seen_at="min(fetched_at)",
            runs="1L",
            last_fetch="max(struct(fetched_at, fetch_id, has_detail))",
            last_listing=f"""max(struct(fetched_at, fetch_id, {", ".join(_LISTING_VALUE_COLUMNS)}))
                             FILTER (WHERE has_detail)""",
        )
    )
    return merge_listing_entries(run_entries)


def merge_listing_entries(entries: DataFrame) -> DataFrame:
    """Merge entries by URL. The entries must come from different runs."""
    return entries.groupBy("url").agg(
        *alias_columns(
            first_seen_at="min(first_seen_at)",
            runs="sum(runs)",
            last_fetch="max(last_fetch)",
            last_listing="max(last_listing)",
        )
    )


def flatten_listing_entries(entries: DataFrame) -> DataFrame:
    """Flatten the entries' struct columns. Removed listings are marked inactive and keep their last values."""
    return entries.selectExpr(
        "url",
        "first_seen_at",
        "last_fetch.fetched_at AS last_seen_at",
        "runs",
        "last_fetch.has_detail AS active",
        *(f"last_listing.{column}" for column in _LISTING_VALUE_COLUMNS),
    )


def extract_price_readings(details: DataFrame) -> DataFrame:
    """Return a price reading for each fetch with a single unambiguous price."""
    priced_listings = with_numeric_columns(details.filter("has_detail"), "price_value")
    return priced_listings.filter("price_value IS NOT NULL").select(
        "url", "fetched_at", "fetch_id", "price_value"
    )


def build_price_versions(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per URL, collapsing consecutive readings with the same price.

    Readings with the same timestamp are deduplicated by keeping the highest ``fetch_id``.
    """
    url_window = SkewAwareWindow.measure(readings, ["url"])
    deduplicated = last_per_key(
        url_window.gather(readings), ["url", "fetched_at"], ["fetch_id"]
    )
    with_previous = url_window.scan(
        deduplicated,
        ["fetched_at"],
        previous=max_preceding(F.struct("fetched_at", "price_value")),
    )
    changes = with_previous.selectExpr(
        "url",
        "price_value",
        "fetched_at AS valid_from",
        "price_value - previous.price_value AS price_change",
    ).filter("price_change IS DISTINCT FROM 0")
    return url_window.scan(
        changes,
        ["valid_from"],
        version=running_row_number(),
        valid_to=min_following("valid_from"),
    ).select("url", "version", "price_value", "valid_from", "valid_to", "price_change")
