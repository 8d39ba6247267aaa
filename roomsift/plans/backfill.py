"""Backfill exports by reprocessing stored runs, for example after a rule change."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.rules import RULE_KINDS
from roomsift.operators.joins import build_key_filter
from roomsift.operators.pages import limit_page_batch_size
from roomsift.plans.exports import feed_exports, portal_exports
from roomsift.plans.from_pages import process_feed_pages, process_portal_pages
from roomsift.plans.inputs import filter_by_values, read_page_runs
from roomsift.settings import (
    DAYS_LIMIT,
    LISTING_THRESHOLD,
    PAGE_CAP,
    POST_CAP,
    STALE_TOLERANCE,
    GateLimits,
)
from roomsift.sources.rule_sheet import read_overrides, read_rules
from roomsift.sources.run_exports import RunExports
from roomsift.sources.scratch import materialize, create_scratch_folder
from roomsift.sources.sinks import run_concurrently
from roomsift.sources.tables import read_table

# Map each output in the summary to its (export, name expression, link expression).
FEED_SUMMARY_SPECS = {
    "seekers": ("seekers", "author", "post_link"),
    "renters": ("renters", "author", "post_link"),
    "author_counts": ("agent_authors", "author", "NULL"),
}
PORTAL_SUMMARY_SPECS = {
    "owner_rooms": ("owner_rooms", "owner", "url"),
    "suspected_rooms": ("suspected_agent_rooms", "owner", "url"),
    "suspected_counts": ("suspected_agents", "owner", "NULL"),
}


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    runs: Sequence[int] = (),
    groups: Sequence[str] = (),
    months: Sequence[str] = (),
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
    spaced_days: bool = False,
    page_cap: int = PAGE_CAP,
    listing_threshold: int = LISTING_THRESHOLD,
    file_format: str = "parquet",
    overrides_file: str | None = None,
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> DataFrame:
    """Reprocess the feed and portal runs that have stored pages, and summarize each run's exports.

    Runs are batched by start month (e.g. "2025-03") and written to the ``feed`` and ``portal``
    directories, so an interruption loses at most one month's work. A feed run is limited to its target
    groups. If ``groups`` is given, only those groups are reprocessed and portal runs are skipped.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    feed_dir = f"{output_dir}/feed"
    portal_dir = f"{output_dir}/portal"
    rules = read_rules(spark, data_dir, RULE_KINDS, rule_csv, rule_titles)
    limits = GateLimits(post_cap, days_limit, stale_tolerance)
    overrides = read_overrides(spark, overrides_file)
    pages = read_table(spark, data_dir, "page_snapshots")
    selected_runs = filter_by_values(
        read_page_runs(spark, data_dir), run_id=runs, month=months
    )
    if groups:
        selected_runs = selected_runs.filter("job = 'feed'")

    def backfill_feeds(month_runs: DataFrame) -> None:
        targets = month_runs.selectExpr(
            "run_id", "explode(array_compact(targets)) AS group_id"
        )
        key_filter = build_key_filter(
            materialize(filter_by_values(targets, group_id=groups)),
            ["run_id", "group_id"],
        )
        settings = limits, overrides, spaced_days, file_format, groups
        process_feed_pages(key_filter(pages), month_runs, rules, feed_dir, *settings)

    def backfill_portal(month_runs: DataFrame) -> None:
        process_portal_pages(
            pages, month_runs, rules, portal_dir, page_cap, listing_threshold
        )

    handlers = {"feed": backfill_feeds, "portal": backfill_portal}
    for month, jobs in sorted(
        selected_runs.groupBy("month").agg(F.collect_set("job")).collect()
    ):
        tasks = [
            partial(
                handlers[job], filter_by_values(selected_runs, month=[month], job=[job])
            )
            for job in jobs
        ]
        with limit_page_batch_size(spark):
            run_concurrently(spark, *tasks)
    return _summarize_exports(
        feed_exports(spark, feed_dir, file_format), "feed", FEED_SUMMARY_SPECS
    ).unionByName(
        _summarize_exports(
            portal_exports(spark, portal_dir), "portal", PORTAL_SUMMARY_SPECS
        )
    )


def _summarize_exports(
    exports: RunExports, job: str, specs: dict[str, tuple[str, str, str]]
) -> DataFrame:
    export_dfs = (
        exports.read(export).selectExpr(
            "run_id", f"'{output}'", "true", f"nullif({name_expr}, '')", link_expr
        )
        for output, (export, name_expr, link_expr) in specs.items()
    )
    placeholder_rows = exports.runs().select(
        "run_id",
        F.explode(F.lit(list(specs))).alias("output"),
        *alias_columns(stored="false", name="string(NULL)", link="string(NULL)"),
    )
    agg_exprs = alias_columns(
        row_count="count_if(stored)",
        names="count(DISTINCT name)",
        links="count(DISTINCT link)",
    )
    by_output = reduce(DataFrame.union, export_dfs, placeholder_rows).groupBy(
        "run_id", "output"
    )
    return by_output.agg(F.lit(job).alias("job"), *agg_exprs)
