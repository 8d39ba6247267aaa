"""End-to-end feed and portal pipelines, from any subset of stored pages to per-run exports."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.rules import FEED_OVERRIDES, Rules
from roomsift.operators.feed import select_accepted_posts, normalize_day_labels
from roomsift.operators.groups import repartition_if_small
from roomsift.operators.joins import build_key_filter
from roomsift.operators.pages import (
    feed_articles,
    listing_fields,
    page_problem,
    parse_pages,
    profile_texts,
    search_results,
    limit_page_batch_size,
)
from roomsift.operators.portal import Crawls, classify_rooms, visited_rooms
from roomsift.operators.triage import triage
from roomsift.plans.catalogs import RawPostLog
from roomsift.plans.exports import feed_exports, portal_exports
from roomsift.settings import LISTING_THRESHOLD, PAGE_CAP, GateLimits
from roomsift.sources.scratch import materialize
from roomsift.sources.sinks import run_concurrently

log = logging.getLogger(__name__)

PORTAL_KINDS = ("search", "detail", "profile")


def process_feed_pages(
    pages: DataFrame,
    runs: DataFrame,
    rules: Rules,
    output_dir: str,
    limits: GateLimits = GateLimits(),
    overrides: Collection[str] = FEED_OVERRIDES,
    spaced_days: bool = False,
    file_format: str = "parquet",
    groups: Collection[str] = (),
) -> DataFrame:
    """Filter, log and triage the posts in ``pages``, overwrite the exports for ``runs``, and return the posts.

    If ``groups`` is given, only those groups are overwritten; other groups in the same runs are unchanged.
    """
    spark, overwrite_keys = pages.sparkSession, runs.select("run_id")
    if groups:
        overwrite_keys = overwrite_keys.withColumn(
            "group_id", F.explode(F.lit(list(groups)))
        )
    with limit_page_batch_size(spark):
        articles = materialize(feed_articles(repartition_if_small(pages))).selectExpr(
            "*", "string(NULL) AS error"
        )
    accepted = select_accepted_posts(
        normalize_day_labels(articles) if spaced_days else articles, rules, limits
    )
    labelled = materialize(triage(accepted.drop("accepted_no"), rules, overrides))
    new_post_count, _ = run_concurrently(
        spark,
        lambda: RawPostLog(spark, f"{output_dir}/raw_posts").append(labelled),
        lambda: feed_exports(spark, output_dir, file_format).replace(
            overwrite_keys, labelled
        ),
    )
    log.info("%d posts added to the raw log", new_post_count)
    return labelled


def process_portal_pages(
    pages: DataFrame,
    runs: DataFrame,
    rules: Rules,
    output_dir: str,
    page_cap: int = PAGE_CAP,
    threshold: int = LISTING_THRESHOLD,
) -> DataFrame:
    """Parse the pages for ``runs`` once, overwrite those runs' exports, and return their classified rooms."""
    selected_pages = build_key_filter(runs, ["run_id"])(
        pages.filter(pages.kind.isin(*PORTAL_KINDS))
    )
    with limit_page_batch_size(pages.sparkSession):
        parsed = materialize(
            parse_pages(repartition_if_small(selected_pages), PORTAL_KINDS)
        )
    crawls = Crawls(
        runs,
        search_results(parsed),
        listing_fields(parsed),
        profile_texts(parsed),
        page_cap,
    )
    rooms = materialize(
        classify_rooms(materialize(visited_rooms(crawls, rules)), threshold)
    )
    problems = parsed.select(
        "run_id", "fetch_id", "kind", "url", page_problem(PORTAL_KINDS).alias("problem")
    )
    export_rows = rooms.unionByName(
        problems.filter("problem IS NOT NULL"), allowMissingColumns=True
    )
    file_count = portal_exports(pages.sparkSession, output_dir).replace(
        runs.select("run_id"), export_rows
    )
    log.info("%d files exported", file_count)
    return rooms
