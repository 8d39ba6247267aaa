"""Traverse next-page links across the stored search pages.

A walk begins at one of a run's start URLs and uses only the latest fetch of each page stored by
that run. There is no cycle detection; the page cap guarantees termination.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.operators.groups import last_per_key
from roomsift.operators.joins import lookup
from roomsift.settings import PAGE_CAP
from roomsift.sources.scratch import materialize

# Exact text of the next-page link, including the leading space.
NEXT_TEXT = " Next ›"

# Factor by which path length grows between materializations.
PATH_GROWTH = 7

FETCH_ORDER = ("fetched_at", "fetch_id")
WALK_KEY = ("run_id", "start_no", "start_url")

_ONWARD_URL_EXPR = f"if(next_text = '{NEXT_TEXT}', next_url, NULL) AS onward_url"


def get_latest_fetches(fetches: DataFrame, key: str = "url") -> DataFrame:
    """Return the latest fetch of each page per run, whether or not it succeeded."""
    return last_per_key(fetches, ["run_id", key], FETCH_ORDER)


def start_urls(runs: DataFrame) -> DataFrame:
    """Return one row per walk. ``start_no`` is the 1-based position in the run's targets, counting nulls."""
    return (
        runs.selectExpr("run_id", "posexplode(targets) AS (place, start_url)")
        .filter("start_url IS NOT NULL")
        .selectExpr("run_id", "bigint(place) + 1 AS start_no", "start_url")
    )


def page_visits(
    runs: DataFrame, search_pages: DataFrame, page_cap: int = PAGE_CAP
) -> DataFrame:
    """Return one row per page of each walk, with its ``hop``, links and, on the last page, ``stop_reason``.

    Walks are computed on fetch ids only, and the pages' links are joined in afterwards.
    """
    if page_cap < 1:
        raise ValueError(f"page_cap must be at least 1, not {page_cap}")
    hops = _build_walks(runs, search_pages, page_cap).selectExpr(
        *WALK_KEY, "size(path) AS hops", "posexplode(path) AS (place, fetch_id)"
    )
    pages = search_pages.selectExpr("fetch_id", "url", "links", _ONWARD_URL_EXPR)
    return lookup(hops, pages, ["fetch_id"]).selectExpr(
        *WALK_KEY,
        "bigint(place) + 1 AS hop",
        "url",
        "links",
        "onward_url",
        f"""CASE WHEN place + 1 < hops THEN NULL
                 WHEN onward_url IS NULL THEN 'last_page'
                 WHEN hops = {page_cap} THEN 'page_cap'
                 ELSE 'not_stored' END AS stop_reason""",
    )


def visited_links(visits: DataFrame) -> DataFrame:
    """Explode visits into one row per non-null link. ``link_no`` is its 1-based position on the page."""
    return (
        visits.selectExpr(*WALK_KEY, "hop", "posexplode(links) AS (place, url)")
        .filter("url IS NOT NULL")
        .selectExpr(*WALK_KEY, "hop", "bigint(place) + 1 AS link_no", "url")
    )


def _build_walks(runs: DataFrame, search_pages: DataFrame, page_cap: int) -> DataFrame:
    """Build the ``path`` of fetch ids for each walk whose first page is stored.

    Uses pointer jumping: each page with a successor holds the path that follows it, and each join
    appends the path held by the last page reached. Fifty hops therefore take thirteen joins, all on
    fetch id, or fewer if every path ends early.
    """
    edges = materialize(_resolve_first_hops(runs, search_pages))
    paths = edges.filter("origin IS NOT NULL").select("origin", "path")
    path_length = 1
    max_hops = page_cap - 1
    while path_length * PATH_GROWTH < max_hops:
        paths = materialize(_extend_walks(paths, paths, PATH_GROWTH - 1))
        path_length = path_length * PATH_GROWTH
        if paths.filter(f"size(path) = {path_length}").isEmpty():
            max_hops = path_length
    starts = edges.filter("origin IS NULL").select(*WALK_KEY, "path")
    repartitioned_starts = starts.repartition(
        runs.sparkSession.sparkContext.defaultParallelism, *WALK_KEY
    )
    walks = _extend_walks(
        repartitioned_starts, paths, math.ceil(max_hops / path_length)
    )
    return walks.withColumn("path", F.slice("path", 1, page_cap))


def _resolve_first_hops(runs: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Resolve each start URL and each ``origin`` page's next link to a ``path`` of one stored fetch id.

    This is the only join on URLs.
    """
    next_links = search_pages.selectExpr(
        "run_id", "fetch_id AS origin", _ONWARD_URL_EXPR
    ).filter("onward_url IS NOT NULL")
    start_links = start_urls(runs).selectExpr(*WALK_KEY, "start_url AS onward_url")
    stored_pages = get_latest_fetches(search_pages).selectExpr(
        "run_id", "url AS onward_url", "array(fetch_id) AS path"
    )
    links = next_links.unionByName(start_links, allowMissingColumns=True)
    return lookup(links, stored_pages, ["run_id", "onward_url"]).drop("onward_url")


def _extend_walks(walks: DataFrame, paths: DataFrame, iterations: int) -> DataFrame:
    """Extend each walk ``iterations`` times by appending the path that follows its last page, if any."""
    passthrough_columns = [column for column in walks.columns if column != "path"]
    tails = paths.selectExpr("origin AS reached", "path AS tail")
    for _ in range(iterations):
        frontier = walks.selectExpr("*", "element_at(path, -1) AS reached")
        walks = frontier.join(tails, "reached", "left").selectExpr(
            *passthrough_columns, "nvl(path || tail, path) AS path"
        )
    return walks
