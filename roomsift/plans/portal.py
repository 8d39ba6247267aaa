"""Portal pipeline that extracts owner listings from stored searches, plus crawl reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomsift.functions.rules import RULE_KINDS
from roomsift.functions.urls import PORTAL_SITE
from roomsift.operators.listings import (
    MANUAL_ENTRY_COLUMNS,
    KEPT_OUTCOMES,
    NUMBER_COLUMNS,
    ROOM_COLUMNS,
    current_listings,
    find_shared_units,
    with_numeric_columns,
    with_room_record,
)
from roomsift.operators.portal import (
    LISTING_KEY,
    VISIT_KEY,
    changes_between_runs,
    classify_listings,
    classify_rooms,
    missing_pages,
    poster_counts,
    rank_posters,
    search_funnel,
    sweep_thresholds,
    visited_rooms,
)
from roomsift.plans.exports import export_rooms
from roomsift.plans.from_pages import process_portal_pages
from roomsift.plans.inputs import filter_by_values, read_crawls, read_portal_rules
from roomsift.settings import LISTING_THRESHOLD, PAGE_CAP
from roomsift.sources.rule_sheet import read_rules
from roomsift.sources.scratch import materialize, create_scratch_folder, store
from roomsift.sources.tables import read_runs, read_table


def owner_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_cap: int = PAGE_CAP,
    listing_threshold: int = LISTING_THRESHOLD,
) -> DataFrame:
    """Find owner-listed rooms in the search results, excluding brokers and flagging frequent posters."""
    output_dir = output_dir or create_scratch_folder(spark)
    visits = visited_rooms(
        read_crawls(spark, data_dir, page_cap), read_portal_rules(spark, data_dir)
    )
    rooms = store(
        classify_rooms(materialize(visits), listing_threshold), output_dir, "rooms"
    )
    export_rooms(rooms, output_dir)
    return _select_page_columns(rooms)


def owner_discovery_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_cap: int = PAGE_CAP,
    listing_threshold: int = LISTING_THRESHOLD,
    runs: Sequence[int] = (),
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> DataFrame:
    """Run the ``owner_listings`` pipeline end to end for runs that stored raw HTML.

    Only the selected ``runs`` (all by default) have their pages parsed and their exports
    overwritten. Pages that yield no data are recorded in ``unreadable_pages``.
    """
    rooms = process_portal_pages(
        read_table(spark, data_dir, "page_snapshots"),
        filter_by_values(read_runs(spark, data_dir, "portal", "html"), run_id=runs),
        read_rules(spark, data_dir, RULE_KINDS, rule_csv, rule_titles),
        output_dir or create_scratch_folder(spark),
        page_cap,
        listing_threshold,
    )
    return _select_page_columns(rooms)


def _select_page_columns(rooms: DataFrame) -> DataFrame:
    page_columns = [
        column
        for column in ROOM_COLUMNS
        if column not in ("url", *MANUAL_ENTRY_COLUMNS)
    ]
    return rooms.select(
        *VISIT_KEY, "url", *page_columns, "listing_count", "owner_class"
    )


def pagination_chain(
    spark: SparkSession, data_dir: str, *, page_cap: int = PAGE_CAP
) -> DataFrame:
    """Return the stored search pages reached from each start URL and why pagination stopped."""
    return read_crawls(spark, data_dir, page_cap).page_visits.selectExpr(
        "run_id",
        "start_no",
        "hop",
        "start_url",
        "url",
        "bigint(nvl(array_size(array_compact(links)), 0)) AS link_count",
        "stop_reason",
    )


def listing_detail_join(
    spark: SparkSession, data_dir: str, *, page_cap: int = PAGE_CAP
) -> DataFrame:
    """Join the links on visited search pages to the listing details from the same run."""
    crawls = read_crawls(spark, data_dir, page_cap)
    visits = crawls.visits_to(current_listings(crawls.details))
    return visits.select(*VISIT_KEY, "url", "fetch_id", "title", "owner")


def listing_agent_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's listings with the broker check that accepted or rejected each one."""
    screened = read_crawls(spark, data_dir).screened(read_portal_rules(spark, data_dir))
    return screened.filter("has_detail").select(
        *LISTING_KEY, "fetch_id", "owner", "outcome"
    )


def listing_broker_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's broker check outcome with a boolean ``kept`` column."""
    outcomes = listing_agent_cascade(spark, data_dir)
    return outcomes.withColumn("kept", outcomes.outcome.isin(*KEPT_OUTCOMES))


def listing_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each run's listings onto the 13-column room schema."""
    listings = current_listings(read_table(spark, data_dir, "listing_details"))
    return with_room_record(listings).select("run_id", *ROOM_COLUMNS, "incomplete")


def price_size_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched listing's price and sizes as numbers; ambiguous values become null."""
    listings = read_table(spark, data_dir, "listing_details").filter("has_detail")
    return with_numeric_columns(listings).select("fetch_id", "url", *NUMBER_COLUMNS)


def same_unit_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms listed by multiple posters, with each listing's markup over the lowest price."""
    return find_shared_units(read_table(spark, data_dir, "listing_details"))


def owner_counts(
    spark: SparkSession, data_dir: str, *, listing_threshold: int = LISTING_THRESHOLD
) -> DataFrame:
    """Rank posters by listing count within each run and class (owner or suspected broker)."""
    rules = read_portal_rules(spark, data_dir)
    return rank_posters(read_crawls(spark, data_dir), rules, listing_threshold)


def owner_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = tuple(range(2, 11)),
) -> DataFrame:
    """Count suspected brokers, owners and their rooms at each listing threshold."""
    classified = classify_listings(
        read_crawls(spark, data_dir), read_portal_rules(spark, data_dir)
    )
    return sweep_thresholds(poster_counts(classified), thresholds)


def listing_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's pages, links and the listings dropped at each funnel stage."""
    return search_funnel(
        read_crawls(spark, data_dir), read_portal_rules(spark, data_dir)
    )


def listing_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings added, removed or repriced since each search's previous completed crawl."""
    return changes_between_runs(read_crawls(spark, data_dir))


def crawl_resume_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: str = PORTAL_SITE,
) -> DataFrame:
    """Build the crawl frontier: search, detail and profile pages each portal run has yet to fetch."""
    frontier = missing_pages(
        read_crawls(spark, data_dir), read_portal_rules(spark, data_dir), site
    )
    return store(frontier, output_dir, "crawl_frontier")
