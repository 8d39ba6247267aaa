"""Individual pipeline steps, each run in isolation over a full table.

Use them to inspect the effect of a single rule before it is combined with the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.numbers import extract_price_digits, price_value
from roomsift.functions.rules import RULE_KINDS
from roomsift.functions.text import normalize_name, normalize_phrase, property_form
from roomsift.functions.urls import (
    group_url,
    is_photo_url,
    extract_profile_id_from_onclick,
    profile_url,
)
from roomsift.operators.campaigns import (
    ROOM_KEY,
    numbered_messages,
    explode_targets,
    room_entries,
    rooms_with_images,
    with_targets,
)
from roomsift.operators.feed import (
    FEED_KEY,
    SIGHTING_KEY,
    cap_posts,
    deduplicate_sightings,
    rank_stale_sightings,
    select_accepted_posts,
    classify_sightings,
    filter_valid_sightings,
    stale_cutoffs,
    with_stale_flag,
)
from roomsift.operators.listings import current_listings, with_profile
from roomsift.operators.pages import page_articles
from roomsift.operators.portal import LISTING_KEY, classify_listings
from roomsift.operators.triage import (
    agent_authors,
    audit_posts,
    filter_linked_posts,
    filter_offers,
    filter_seekers,
    segment,
    triage,
)
from roomsift.plans.inputs import (
    read_crawls,
    read_media,
    read_parsed,
    read_portal_rules,
)
from roomsift.plans.triage import post_triage
from roomsift.settings import (
    DAYS_LIMIT,
    LISTING_THRESHOLD,
    POST_CAP,
    STALE_TOLERANCE,
    GateLimits,
)
from roomsift.sources.rule_sheet import read_rule_sheet, read_rules
from roomsift.sources.tables import POST_COLUMNS, read_table


def drop_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out saved posts that have no link, as triage does."""
    return filter_linked_posts(read_table(spark, data_dir, "saved_posts")).select(
        "row_id", *POST_COLUMNS
    )


def length_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved post's content length and the segment derived from it."""
    return read_table(spark, data_dir, "saved_posts").select(
        "row_id",
        *alias_columns(characters="bigint(length(content))", segment=segment()),
    )


def seeker_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seeker posts, defined as those with short or missing content."""
    return filter_seekers(read_table(spark, data_dir, "saved_posts")).select(
        "row_id", *POST_COLUMNS
    )


def post_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved offer using the phrase lists."""
    status = read_rules(spark, data_dir).offer_status("content")
    return filter_offers(read_table(spark, data_dir, "saved_posts")).select(
        "row_id", status.alias("status")
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in ``post_link`` and in each rule list."""
    posts = read_table(spark, data_dir, "saved_posts")
    links = posts.selectExpr("'post_link' AS field", "post_link AS value")
    cells = read_rule_sheet(spark, data_dir).unpivot(
        [], list(RULE_KINDS), "field", "value"
    )
    agg_exprs = alias_columns(
        total="count(*)", nulls="count_if(value IS NULL)", remaining="count(value)"
    )
    return links.unionByName(cells).groupBy("field").agg(*agg_exprs)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked posts in the seeker and renter segments; an empty segment reports 0."""
    return audit_posts(read_table(spark, data_dir, "saved_posts")).selectExpr(
        "stack(2, 'seeker', seekers, 'renter', renters) AS (segment, posts)",
        "remaining AS total",
    )


def ranked_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the top broker authors by offer count."""
    posts = read_table(spark, data_dir, "saved_posts")
    return agent_authors(triage(posts, read_rules(spark, data_dir))).limit(rows)


def result_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export triage results as CSV for spreadsheets and read them back as users receive them."""
    return post_triage(spark, data_dir, output_dir, file_format="csv")


def name_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out saved posts whose author is on the broker name blocklist."""
    is_blocked = read_rules(spark, data_dir).is_broker_name("author")
    return (
        read_table(spark, data_dir, "saved_posts")
        .filter(~is_blocked)
        .select("row_id", "author")
    )


def fragment_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out saved posts whose author name contains a blocklisted fragment."""
    is_blocked = read_rules(spark, data_dir).has_broker_fragment("author")
    return (
        read_table(spark, data_dir, "saved_posts")
        .filter(~is_blocked)
        .select("row_id", "author")
    )


def stale_flag(
    spark: SparkSession, data_dir: str, *, days_limit: int = DAYS_LIMIT
) -> DataFrame:
    """Return the post age in days and the stale flag for each sighting."""
    sightings = with_stale_flag(
        read_table(spark, data_dir, "feed_sightings"), days_limit
    )
    age_expr = "bigint(datediff(date(fetched_at), post_date)) AS age_days"
    return sightings.selectExpr(*SIGHTING_KEY, age_expr, "stale").distinct()


def stale_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
) -> DataFrame:
    """Return the sighting at which each feed is cut off by the stale post limit."""
    valid_sightings = filter_valid_sightings(
        read_table(spark, data_dir, "feed_sightings"), read_rules(spark, data_dir)
    )
    limits = GateLimits(POST_CAP, days_limit, stale_tolerance)
    return stale_cutoffs(
        rank_stale_sightings(with_stale_flag(valid_sightings, days_limit), limits),
        limits,
    )


def first_seen_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings by feed and post link, keeping the first occurrence."""
    return deduplicate_sightings(read_table(spark, data_dir, "feed_sightings")).select(
        *SIGHTING_KEY, "post_link"
    )


def group_cap(
    spark: SparkSession, data_dir: str, *, post_cap: int = POST_CAP
) -> DataFrame:
    """Apply the post cap to each feed's valid, deduplicated sightings, regardless of post age."""
    valid_sightings = filter_valid_sightings(
        read_table(spark, data_dir, "feed_sightings"), read_rules(spark, data_dir)
    )
    return cap_posts(deduplicate_sightings(valid_sightings), post_cap).select(
        *SIGHTING_KEY, "accepted_no", "post_link"
    )


def batch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union saved and newly accepted posts across all runs and groups."""
    accepted = select_accepted_posts(
        read_table(spark, data_dir, "feed_sightings"), read_rules(spark, data_dir)
    )
    saved = read_table(spark, data_dir, "saved_posts")
    return saved.select(*FEED_KEY, *POST_COLUMNS).unionByName(
        accepted.select(*FEED_KEY, *POST_COLUMNS)
    )


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings by group and filter outcome across all runs."""
    sightings = read_table(spark, data_dir, "feed_sightings")
    outcomes = classify_sightings(sightings, read_rules(spark, data_dir))
    return outcomes.groupBy("group_id", "outcome").agg(F.expr("count(*) AS sightings"))


def content_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article's content and its source element: message, preview or story."""
    source_expr = """CASE WHEN message != '' THEN 'message' WHEN preview != '' THEN 'preview'
                     WHEN story != '' THEN 'story' END AS content_source"""
    articles = page_articles(read_parsed(spark, data_dir, "feed"))
    return articles.selectExpr("fetch_id", "place", "author", "content", source_expr)


def image_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image URL on the stored permalink pages, flagging those treated as post photos."""
    images = read_parsed(spark, data_dir, "permalink").selectExpr(
        "fetch_id", "posexplode(permalink.sources) AS (place, src)"
    )
    is_photo = F.coalesce(is_photo_url(F.col("src")), F.lit(False))
    return images.select(
        "fetch_id",
        *alias_columns(image_no="bigint(place) + 1", src="src", is_photo=is_photo),
    )


def title_owner_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetched listings whose title exempts them from the broker checks."""
    is_owner_title = read_rules(spark, data_dir).is_owner_title("title")
    listings = read_table(spark, data_dir, "listing_details").filter("has_detail")
    return listings.select("fetch_id", "title", is_owner_title.alias("owner_title"))


def agent_text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetched listings and profiles whose text matches the broker phrase rules."""
    rules = read_portal_rules(spark, data_dir)
    listings = read_table(spark, data_dir, "listing_details").filter("has_detail")
    profiles = read_table(spark, data_dir, "member_profiles")
    return listings.select(
        "fetch_id",
        *alias_columns(kind="'detail'", is_agent=rules.is_broker_text("content")),
    ).unionByName(
        profiles.select(
            "fetch_id",
            *alias_columns(
                kind="'profile'", is_agent=rules.is_broker_profile("profile_text")
            ),
        )
    )


def profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listings to poster profiles from the same run and flag broker profiles."""
    listings = current_listings(read_table(spark, data_dir, "listing_details"))
    profiles = read_table(spark, data_dir, "member_profiles")
    return with_profile(listings, profiles, read_portal_rules(spark, data_dir)).select(
        *LISTING_KEY,
        "profile_id",
        profile_url("profile_id").alias("profile_url"),
        "profile_found",
        "agent_profile",
    )


def owner_frequency_split(
    spark: SparkSession, data_dir: str, *, listing_threshold: int = LISTING_THRESHOLD
) -> DataFrame:
    """Return listings that pass the broker checks, with their visit count and poster class."""
    rules = read_portal_rules(spark, data_dir)
    classified = classify_listings(
        read_crawls(spark, data_dir), rules, listing_threshold
    )
    return classified.select(
        *LISTING_KEY, "owner", "visits", "listing_count", "owner_class"
    )


def price_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched price as raw text, in room record format and as a number."""
    listings = read_table(spark, data_dir, "listing_details").filter("has_detail")
    price_columns = alias_columns(
        price=extract_price_digits("price_text"), price_value=price_value("price_text")
    )
    return listings.select("fetch_id", "price_text", *price_columns)


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fetched listing's poster name, content and properties for rule matching."""
    normalized_columns = alias_columns(
        owner=normalize_name("owner"),
        content=normalize_phrase("content"),
        properties=F.transform("properties", property_form),
    )
    return (
        read_table(spark, data_dir, "listing_details")
        .filter("has_detail")
        .select("fetch_id", *normalized_columns)
    )


def entity_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build URLs for the distinct groups in feed sightings and profiles referenced by listings."""
    groups = (
        read_table(spark, data_dir, "feed_sightings")
        .selectExpr("group_id AS id")
        .distinct()
    )
    details = read_table(spark, data_dir, "listing_details")
    profiles = (
        details.select(extract_profile_id_from_onclick("onclick").alias("id"))
        .distinct()
        .dropna()
    )
    return groups.select(
        *alias_columns(kind="'group'", id="id", url=group_url("id"))
    ).unionByName(
        profiles.select(
            *alias_columns(kind="'profile'", id="id", url=profile_url("id"))
        )
    )


def media_scan(
    spark: SparkSession, data_dir: str, *, image_dir: str | None = None
) -> DataFrame:
    """List each room's image files, excluding top-level, hidden and nested files."""
    entries = room_entries(read_media(spark, data_dir, image_dir))
    return entries.filter("is_image").select(*ROOM_KEY, "path", "size_bytes").distinct()


def sorted_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's rooms and ad messages with the ordinal used as their join key."""
    rooms = rooms_with_images(read_media(spark, data_dir))
    messages = numbered_messages(read_table(spark, data_dir, "campaigns"))
    return rooms.selectExpr(
        "campaign_id", "'room' AS kind", "room_no AS ordinal", "room AS value"
    ).unionByName(
        messages.selectExpr(
            "campaign_id", "'message' AS kind", "ordinal", "message AS value"
        )
    )


def message_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each post body by appending the campaign footer to the ad message."""
    return numbered_messages(read_table(spark, data_dir, "campaigns")).drop("message")


def room_group_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each room with every target group in its campaign, numbering posts by room, then group."""
    rooms = rooms_with_images(read_media(spark, data_dir))
    posts = explode_targets(
        with_targets(rooms, read_table(spark, data_dir, "campaigns"))
    )
    return posts.select("campaign_id", "post_no", "room", "group_id")
