"""Jobs that combine group feed and portal data into contacts, leads and matches."""

from pyspark.sql import DataFrame, SparkSession

from roomsift.operators.groups import repartition_if_small
from roomsift.operators.leads import (
    ORIGINAL_AUTHOR_EXPR,
    ad_contacts,
    feed_leads,
    match_seekers,
    owner_rooms,
    portal_leads,
    find_poster_rings,
    find_unlisted_brokers,
)
from roomsift.operators.offer_records import known_condos, with_room_attributes
from roomsift.operators.portal import classify_listings, poster_counts
from roomsift.operators.triage import filter_offers
from roomsift.plans.inputs import read_crawls, read_portal_rules
from roomsift.sources.rule_sheet import read_rules
from roomsift.sources.scratch import store
from roomsift.sources.tables import read_table


def contact_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the phone numbers and LINE IDs that posters publish in their ads."""
    posts = read_table(spark, data_dir, "saved_posts")
    return ad_contacts(posts, read_table(spark, data_dir, "listing_details"))


def contact_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posters into broker firms by the contact details their ads share."""
    return find_poster_rings(
        contact_extract(spark, data_dir), read_rules(spark, data_dir)
    )


def blocklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker authors and suspected brokers that are not yet on the rule sheet's blocklist."""
    rules = read_portal_rules(spark, data_dir)
    posters = poster_counts(classify_listings(read_crawls(spark, data_dir), rules))
    return find_unlisted_brokers(
        read_table(spark, data_dir, "saved_posts"), posters, rules
    )


def owner_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine current owner-listed rooms from the feeds and the portal, with each ad's contact details."""
    crawls = read_crawls(spark, data_dir)
    rules = read_portal_rules(spark, data_dir)
    feed_leads_df = feed_leads(read_table(spark, data_dir, "saved_posts"), rules)
    portal_leads_df = portal_leads(
        owner_rooms(classify_listings(crawls, rules)), crawls.details
    )
    return store(feed_leads_df.unionByName(portal_leads_df), output_dir, "owner_leads")


def seeker_listing_match(
    spark: SparkSession, data_dir: str, *, suggestions: int = 3
) -> DataFrame:
    """Match each seeker to the cheapest owner-listed rooms within budget in a condo their post mentions."""
    classified = classify_listings(
        read_crawls(spark, data_dir), read_portal_rules(spark, data_dir)
    )
    posts = read_table(spark, data_dir, "saved_posts")
    return match_seekers(posts, owner_rooms(classified), suggestions)


def offer_room_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse group offers into room records: condo, building, floor, area, bedrooms, bathrooms and rent."""
    offers = filter_offers(read_table(spark, data_dir, "saved_posts"))
    condos = known_condos(read_table(spark, data_dir, "listing_details"))
    return with_room_attributes(repartition_if_small(offers), condos).selectExpr(
        "row_id",
        "post_link",
        f"{ORIGINAL_AUTHOR_EXPR} AS poster",
        "condo_name",
        "building",
        "floor_no",
        "area_sqm",
        "bedrooms",
        "bathrooms",
        "price_value",
    )
