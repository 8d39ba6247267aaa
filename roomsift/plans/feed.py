"""Feed jobs that turn stored pages or sightings into accepted posts, and reports on gate outcomes.

With ``spaced_days``, a label such as "3 วัน" is parsed as three days ago rather than as today.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomsift.operators.feed import (
    SIGHTING_KEY,
    feed_funnel,
    select_accepted_posts,
    classify_sightings,
    with_block_reason,
    normalize_day_labels,
    with_stale_flag,
)
from roomsift.operators.gate_sweep import sweep_limits
from roomsift.plans.exports import publish_feeds, published_post_exports
from roomsift.plans.from_pages import process_feed_pages
from roomsift.plans.inputs import filter_by_values
from roomsift.settings import DAYS_LIMIT, POST_CAP, STALE_TOLERANCE, GateLimits
from roomsift.sources.rule_sheet import read_overrides, read_rules
from roomsift.sources.run_exports import ROWS_PER_FILE
from roomsift.sources.scratch import create_scratch_folder, store
from roomsift.sources.tables import read_runs, read_table


def feed_collect_and_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
    spaced_days: bool = False,
    file_format: str = "parquet",
    runs: Sequence[int] = (),
    groups: Sequence[str] = (),
    overrides_file: str | None = None,
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> DataFrame:
    """Run the end-to-end feed job: parse stored group pages, then filter, log, triage and export their posts.

    Only pages from the selected ``runs`` and ``groups`` are parsed (all by default). Log appends are
    deduplicated and exports are overwritten per run, so the job is safe to rerun after an interruption
    or when a run has stored more pages. Posts from other runs and groups are unchanged.
    """
    feed_pages = read_table(spark, data_dir, "page_snapshots").filter("kind = 'feed'")
    pages = filter_by_values(feed_pages, run_id=runs, group_id=groups)
    return process_feed_pages(
        pages,
        pages.select("run_id"),
        read_rules(spark, data_dir, rule_csv=rule_csv, rule_titles=rule_titles),
        output_dir or create_scratch_folder(spark),
        GateLimits(post_cap, days_limit, stale_tolerance),
        read_overrides(spark, overrides_file),
        spaced_days,
        file_format,
        groups,
    )


def publish_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    runs: Sequence[int] = (),
    groups: Sequence[str] = (),
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
    overrides_file: str | None = None,
    file_rows: int = ROWS_PER_FILE,
) -> DataFrame:
    """Publish the accepted posts as plain CSV files: ``seekers``, ``renters`` and brokers' ``author_counts``.

    Only feeds from the selected ``runs`` and ``groups`` are filtered and overwritten (all by default).
    Author counts are recomputed for the affected runs. A failure leaves no partial files, and retrying
    the same call completes the export. Returns every published record with the name of its ``output``.
    """
    exports = published_post_exports(
        spark, output_dir or create_scratch_folder(spark), file_rows
    )
    publish_feeds(
        exports,
        filter_by_values(
            read_table(spark, data_dir, "feed_sightings"), run_id=runs, group_id=groups
        ),
        read_rules(spark, data_dir),
        GateLimits(post_cap, days_limit, stale_tolerance),
        read_overrides(spark, overrides_file),
    )
    return exports.read_all()


def feed_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
    spaced_days: bool = False,
) -> DataFrame:
    """Filter sightings to accepted posts: drop known brokers, deduplicate, and apply staleness and post limits."""
    limits = GateLimits(post_cap, days_limit, stale_tolerance)
    sightings = _maybe_normalize_day_labels(
        read_table(spark, data_dir, "feed_sightings"), spaced_days
    )
    return store(
        select_accepted_posts(sightings, read_rules(spark, data_dir), limits),
        output_dir,
        "accepted_posts",
    )


def feed_gate_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
    spaced_days: bool = False,
) -> DataFrame:
    """Return every sighting with the reason the gate accepted or dropped it."""
    sightings = _maybe_normalize_day_labels(
        read_table(spark, data_dir, "feed_sightings"), spaced_days
    )
    limits = GateLimits(post_cap, days_limit, stale_tolerance)
    return classify_sightings(sightings, read_rules(spark, data_dir), limits)


def feed_funnel_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
    spaced_days: bool = False,
) -> DataFrame:
    """Count sightings by outcome for each run and group, and report why each feed ended."""
    sightings = _maybe_normalize_day_labels(
        read_table(spark, data_dir, "feed_sightings"), spaced_days
    )
    limits = GateLimits(post_cap, days_limit, stale_tolerance)
    outcomes = classify_sightings(sightings, read_rules(spark, data_dir), limits)
    return feed_funnel(outcomes, read_runs(spark, data_dir, "feed", "fields"), post_cap)


def gate_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    day_limits: Sequence[int] = (1, 3, 5, 7),
    stale_tolerances: Sequence[int] = (1, 5, 10),
    post_cap: int = POST_CAP,
) -> DataFrame:
    """Count the posts and owner offers accepted under each combination of day limit and stale tolerance."""
    sightings = read_table(spark, data_dir, "feed_sightings")
    return sweep_limits(
        sightings, read_rules(spark, data_dir), day_limits, stale_tolerances, post_cap
    )


def post_date_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    days_limit: int = DAYS_LIMIT,
    spaced_days: bool = False,
) -> DataFrame:
    """Parse each sighting's Thai date label into a date and flag stale posts."""
    sightings = _maybe_normalize_day_labels(
        read_table(spark, data_dir, "feed_sightings"), spaced_days
    )
    return (
        with_stale_flag(sightings, days_limit)
        .select(*SIGHTING_KEY, "date", "post_date", "stale")
        .distinct()
    )


def author_sharer_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sighting's author and shared author against the broker blocklist and report the match reason."""
    sightings = read_table(spark, data_dir, "feed_sightings")
    flagged = with_block_reason(sightings, read_rules(spark, data_dir))
    return flagged.select(
        *SIGHTING_KEY, "blocked", "blocked_field", "blocked_by"
    ).distinct()


def _maybe_normalize_day_labels(sightings: DataFrame, spaced_days: bool) -> DataFrame:
    return normalize_day_labels(sightings) if spaced_days else sightings
