"""Identify rooms listed by owners from the stored pages of portal crawls."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.numbers import price_value
from roomsift.functions.rules import Rules
from roomsift.functions.urls import PORTAL_SITE, profile_url
from roomsift.operators.groups import SkewAwareWindow, max_preceding, running_row_number
from roomsift.operators.joins import lookup
from roomsift.operators.listings import (
    KEPT_OUTCOMES,
    REJECTED_OUTCOMES,
    ROOM_COLUMNS,
    current_listings,
    screen_listings,
    with_room_record,
)
from roomsift.operators.pagination import (
    WALK_KEY,
    page_visits,
    start_urls,
    visited_links,
)
from roomsift.settings import LISTING_THRESHOLD, PAGE_CAP

LISTING_KEY = ("run_id", "url")
VISIT_KEY = ("run_id", "start_no", "hop", "link_no")


@dataclass(frozen=True)
class Crawls:
    """Portal runs and their stored pages. Pages are scoped to the run that stored them."""

    runs: DataFrame
    search_pages: DataFrame
    details: DataFrame
    profiles: DataFrame
    page_cap: int = PAGE_CAP

    @cached_property
    def page_visits(self) -> DataFrame:
        """The search pages reached by paginating from each start URL."""
        return page_visits(self.runs, self.search_pages, self.page_cap)

    @property
    def links(self) -> DataFrame:
        """The links on the visited search pages, including duplicates."""
        return visited_links(self.page_visits)

    def visits_to(self, listings: DataFrame) -> DataFrame:
        """Join the visited links to ``listings`` on run and URL."""
        return lookup(self.links, listings, LISTING_KEY)

    def screened(self, rules: Rules) -> DataFrame:
        """Return all stored listing pages with their screening ``outcome``."""
        return screen_listings(self.details, self.profiles, rules)

    def kept(self, rules: Rules) -> DataFrame:
        """Return the listings that pass the broker checks and have a non-null ``owner``."""
        return self.screened(rules).filter(
            F.col("outcome").isin(*KEPT_OUTCOMES) & F.isnotnull("owner")
        )


def visited_rooms(crawls: Crawls, rules: Rules) -> DataFrame:
    """Return a room record per visit to a kept listing, using one pagination pass and one join."""
    return crawls.visits_to(with_room_record(crawls.kept(rules))).select(
        *VISIT_KEY, *ROOM_COLUMNS
    )


def classify_rooms(rooms: DataFrame, threshold: int = LISTING_THRESHOLD) -> DataFrame:
    """Add each poster's ``listing_count`` and ``owner_class`` to a materialized table of visited rooms."""
    counts = rooms.groupBy("run_id", "owner").agg(F.expr("count(*) AS listing_count"))
    with_counts = lookup(rooms, counts, ["run_id", "owner"]).select(
        *rooms.columns, "listing_count"
    )
    return _with_owner_class(with_counts, threshold)


def classify_listings(
    crawls: Crawls, rules: Rules, threshold: int = LISTING_THRESHOLD
) -> DataFrame:
    """Return visited listings that pass the broker checks, deduplicated per run, with ``owner_class``.

    A poster with ``threshold`` or more rooms in a run after screening is an "expected_agent". Every
    visit counts as a room, so ``listing_count`` sums the ``visits`` of the poster's listings.
    """
    visits = crawls.links.groupBy(*LISTING_KEY).agg(F.expr("count(*) AS visits"))
    poster_window = SkewAwareWindow.measure(
        crawls.details.filter("owner IS NOT NULL"), ["run_id", "owner"]
    )
    listings = poster_window.overall(
        crawls.kept(rules).join(visits, list(LISTING_KEY)),
        listing_count=F.sum("visits"),
    )
    return _with_owner_class(listings, threshold)


def _with_owner_class(df: DataFrame, threshold: int) -> DataFrame:
    return df.withColumn(
        "owner_class",
        F.expr(f"if(listing_count < {threshold}, 'owner', 'expected_agent')"),
    )


def poster_counts(classified_listings: DataFrame) -> DataFrame:
    """Aggregate to one row per run and poster, adding the number of distinct listing URLs."""
    return classified_listings.groupBy(
        "run_id", "owner", "owner_class", "listing_count"
    ).agg(F.expr("count(*) AS distinct_urls"))


def rank_posters(
    crawls: Crawls, rules: Rules, threshold: int = LISTING_THRESHOLD
) -> DataFrame:
    """Rank posters per run and class, flagging those who reach ``threshold`` only through duplicate links."""
    posters = poster_counts(classify_listings(crawls, rules, threshold)).withColumn(
        "only_by_repeats",
        F.expr(f"owner_class = 'expected_agent' AND distinct_urls < {threshold}"),
    )
    class_window = SkewAwareWindow.measure(crawls.details, ["run_id"]).by("owner_class")
    return class_window.scan(
        posters, [F.desc("listing_count"), "owner"], position=running_row_number()
    )


def sweep_thresholds(posters: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count suspected agents, owners and their rooms at each threshold, in one pass over ``posters``."""
    structs_sql = ", ".join(
        f"""struct(
            {threshold}L AS threshold,
            count_if(listing_count >= {threshold}) AS suspected_posters,
            nvl(sum(listing_count) FILTER (WHERE listing_count >= {threshold}), 0) AS suspected_rooms,
            count_if(listing_count < {threshold}) AS owner_posters,
            nvl(sum(listing_count) FILTER (WHERE listing_count < {threshold}), 0) AS owner_rooms)"""
        for threshold in sorted(set(thresholds))
    )
    return posters.selectExpr(f"array({structs_sql}) AS sweep").selectExpr(
        "inline(sweep)"
    )


def search_funnel(crawls: Crawls, rules: Rules) -> DataFrame:
    """Count the pages, links and link outcomes of each paginated search."""
    outcomes = ("not_stored", "no_detail", *REJECTED_OUTCOMES, *KEPT_OUTCOMES)
    page_links = crawls.page_visits.selectExpr(
        *WALK_KEY, "hop", "explode_outer(links) AS url"
    )
    return (
        lookup(
            page_links,
            crawls.screened(rules).select(*LISTING_KEY, "outcome"),
            LISTING_KEY,
            "left",
        )
        .withColumn("fate", F.expr("if(url IS NULL, NULL, nvl(outcome, 'not_stored'))"))
        .groupBy(*WALK_KEY)
        .agg(
            *alias_columns(
                pages="max(hop)",
                links="count(url)",
                **{outcome: f"count_if(fate = '{outcome}')" for outcome in outcomes},
            )
        )
    )


def missing_pages(crawls: Crawls, rules: Rules, site: str = PORTAL_SITE) -> DataFrame:
    """Return each run's crawl frontier: the search, detail and profile pages it would fetch next."""
    seed_urls = start_urls(crawls.runs).selectExpr("run_id", "start_url AS url")
    missing_next_page = crawls.page_visits.filter("stop_reason = 'not_stored'")
    missing_searches = (
        seed_urls.join(
            crawls.search_pages.select(*LISTING_KEY).distinct(),
            list(LISTING_KEY),
            "left_anti",
        )
        .unionByName(missing_next_page.selectExpr("run_id", "onward_url AS url"))
        .selectExpr("run_id", "'search' AS kind", "url")
    )
    missing_details_and_profiles = (
        crawls.links.select(*LISTING_KEY)
        .distinct()
        .join(crawls.screened(rules), list(LISTING_KEY), "left")
        .filter(
            "outcome IS NULL OR (outcome = 'kept' AND profile_id IS NOT NULL AND NOT profile_found)"
        )
        .select(
            "run_id",
            *alias_columns(
                kind="if(outcome IS NULL, 'detail', 'profile')",
                url=F.coalesce(profile_url("profile_id", site), "url"),
            ),
        )
    )
    return missing_searches.unionByName(missing_details_and_profiles).distinct()


def changes_between_runs(crawls: Crawls) -> DataFrame:
    """Return the listings added, removed or repriced per start URL since its previous finished crawl.

    A crawl takes part in at most two comparisons. Its listings are replicated to both, so a single
    aggregation finds each listing's old and new values without a self-join.
    """
    finished_runs = crawls.runs.filter("finished_at IS NOT NULL")
    searches = finished_runs.selectExpr(
        "run_id", "started_at", "explode(array_distinct(targets)) AS start_url"
    )
    first_pages = crawls.search_pages.selectExpr(
        "run_id", "url AS start_url"
    ).distinct()
    with_previous_run = SkewAwareWindow.measure(searches, ["start_url"]).scan(
        searches.join(first_pages, ["run_id", "start_url"]),
        ["started_at", "run_id"],
        previous=max_preceding(F.struct("started_at", "run_id")),
    )
    comparison_runs = with_previous_run.filter("previous IS NOT NULL").selectExpr(
        "start_url",
        "run_id AS current_run_id",
        "previous.run_id AS previous_run_id",
        "stack(2, run_id, true, previous.run_id, false) AS (run_id, is_current)",
    )
    prices = current_listings(crawls.details).select(
        *LISTING_KEY, price_value("price_text").alias("price")
    )
    distinct_links = crawls.links.select("start_url", *LISTING_KEY).distinct()
    return (
        lookup(
            lookup(distinct_links, prices, LISTING_KEY),
            comparison_runs,
            ["run_id", "start_url"],
        )
        .groupBy(
            "start_url", F.expr("current_run_id AS run_id"), "url", "previous_run_id"
        )
        .agg(
            *alias_columns(
                change="""CASE WHEN bool_and(is_current) THEN 'new'
                               WHEN bool_or(is_current) THEN 'repriced' ELSE 'gone' END""",
                old_price="max(price) FILTER (WHERE NOT is_current)",
                new_price="max(price) FILTER (WHERE is_current)",
            )
        )
        .filter("change != 'repriced' OR old_price != new_price")
    )
