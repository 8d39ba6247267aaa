"""Operators that combine group and portal data: contacts, broker firms, owner leads and matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.contacts import extract_line_ids, extract_phones
from roomsift.functions.numbers import extract_budget, price_value
from roomsift.functions.rules import Rules
from roomsift.operators.components import connected_components
from roomsift.operators.feed import HAS_LINK
from roomsift.operators.groups import last_per_key, top_per_key
from roomsift.operators.joins import lookup
from roomsift.operators.mentions import find_mentions
from roomsift.operators.pagination import FETCH_ORDER
from roomsift.operators.triage import (
    SAVED_ORDER,
    is_owner_offer,
    filter_offers,
    filter_seekers,
)
from roomsift.sources.scratch import materialize

ORIGINAL_AUTHOR_EXPR = "nvl(shared_author, author)"


def ad_contacts(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per distinct phone number or LINE id in each ad's text."""
    ads = posts.selectExpr(
        "'feed' AS source",
        "row_id AS record_id",
        f"{ORIGINAL_AUTHOR_EXPR} AS poster",
        "content",
    ).unionByName(
        details.selectExpr(
            "'portal' AS source", "fetch_id AS record_id", "owner AS poster", "content"
        )
    )
    contacts_by_kind = F.create_map(
        F.lit("phone"),
        extract_phones("content"),
        F.lit("line_id"),
        extract_line_ids("content"),
    )
    return ads.select(
        "*", F.explode(contacts_by_kind).alias("kind", "found")
    ).selectExpr("source", "record_id", "kind", "explode(found) AS value", "poster")


def find_poster_rings(contacts: DataFrame, rules: Rules) -> DataFrame:
    """Return posters linked by shared contacts, with the name and size of their ring (connected component).

    Each poster gets an edge only to the first poster of each contact, so the edge count is linear
    rather than quadratic in the number of posters sharing that contact.
    """
    contact_keys = ["kind", "value"]
    named_posters = contacts.filter("poster NOT IN ('', 'Unknown')")
    poster_contacts = materialize(
        named_posters.select(*contact_keys, "poster").distinct()
    )
    contact_stats = poster_contacts.groupBy(*contact_keys).agg(
        *alias_columns(first="min(poster)", posters="count(*)")
    )
    edges = lookup(
        poster_contacts, contact_stats.filter("posters > 1"), contact_keys
    ).select("poster", "first")
    non_root_members = connected_components(edges).toDF("poster", "ring")
    members = non_root_members.unionByName(
        non_root_members.selectExpr("ring AS poster", "ring").distinct()
    )
    ring_stats = members.groupBy("ring").agg(
        *alias_columns(
            ring_size="count(*)", listed_members=F.count_if(rules.is_listed("poster"))
        )
    )
    return lookup(members, ring_stats, ["ring"]).select(
        "poster", "ring", "ring_size", "listed_members"
    )


def feed_leads(posts: DataFrame, rules: Rules) -> DataFrame:
    """Return a lead for each link whose latest saved post is an owner offer with no blocklisted author."""
    latest_posts = last_per_key(posts.filter(HAS_LINK), ["post_link"], SAVED_ORDER)
    leads = latest_posts.filter(
        is_owner_offer(rules) & ~rules.blocks_post()
    ).selectExpr(
        "'feed' AS source",
        "post_link AS url",
        f"{ORIGINAL_AUTHOR_EXPR} AS poster",
        "saved_at AS seen_at",
        "string(NULL) AS condo_name",
        "bigint(NULL) AS price_value",
        "content",
    )
    return _with_contacts(leads)


def owner_rooms(classified_listings: DataFrame) -> DataFrame:
    """Return listings whose poster was classified as an owner in the latest run that kept them."""
    owner_listings = last_per_key(classified_listings, ["url"], FETCH_ORDER).filter(
        "owner_class = 'owner'"
    )
    return owner_listings.withColumn(
        "price_value", price_value("price_text")
    ).selectExpr(
        "fetch_id",
        "url",
        "owner AS poster",
        "fetched_at AS seen_at",
        "condo_name",
        "price_value",
    )


def portal_leads(rooms: DataFrame, details: DataFrame) -> DataFrame:
    """Convert owner rooms to leads. The text is joined last to keep it out of earlier shuffles."""
    leads = rooms.join(details.select("fetch_id", "content"), "fetch_id")
    return _with_contacts(leads.selectExpr("'portal' AS source", "* EXCEPT (fetch_id)"))


def _with_contacts(leads: DataFrame) -> DataFrame:
    return leads.withColumns(
        {"phones": extract_phones("content"), "line_ids": extract_line_ids("content")}
    ).drop("content")


def find_unlisted_brokers(
    posts: DataFrame, posters: DataFrame, rules: Rules
) -> DataFrame:
    """Find suspected brokers in the groups or on the portal who are not yet on any list.

    Each name includes the evidence for and against: counts of its distinct broker and owner offers,
    and of the portal runs that flagged it.
    """
    labelled_offers = filter_offers(posts).select(
        *alias_columns(
            name="author", post_link="post_link", status=rules.offer_status("content")
        )
    )
    suspected_brokers = posters.filter("owner_class = 'expected_agent'").selectExpr(
        "owner AS name", "run_id"
    )
    evidence_counts = alias_columns(
        agent_offers="count_if(status = 'agent')",
        owner_offers="count_if(status = 'owner')",
        suspected_runs="count(run_id)",
    )
    return (
        labelled_offers.distinct()
        .unionByName(suspected_brokers, allowMissingColumns=True)
        .filter(F.expr("name NOT IN ('', 'Unknown')") & ~rules.is_listed("name"))
        .groupBy("name")
        .agg(*evidence_counts)
        .filter("agent_offers + suspected_runs > 0")
    )


def match_seekers(
    posts: DataFrame, rooms: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Match each seeker to the cheapest rooms within budget in the condos their post mentions.

    A budget is only an upper bound, so only a condo's ``max_suggestions`` cheapest rooms can qualify.
    Selecting those before the join bounds the rows per seeker, even for condos with many listings.
    """
    price_order = ["price_value", "url"]
    priced_rooms = rooms.filter("condo_name != '' AND price_value > 0").selectExpr(
        "lower(condo_name) AS name", "url", "condo_name", "price_value"
    )
    cheapest_rooms = materialize(
        top_per_key(priced_rooms, ["name"], price_order, max_suggestions, "place")
    )
    seekers = filter_seekers(posts).select(
        "row_id",
        *alias_columns(text="lower(content)", budget=extract_budget("content")),
    )
    affordable_matches = find_mentions(seekers, cheapest_rooms).filter(
        "budget IS NULL OR price_value <= budget"
    )
    return top_per_key(
        affordable_matches, ["row_id"], price_order, max_suggestions, "position"
    ).select("row_id", "position", "url", "condo_name", "price_value", "budget")
