"""File exports for the triage and portal jobs."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.rules import FEED_OVERRIDES, Rules
from roomsift.operators.feed import FEED_KEY, select_accepted_posts
from roomsift.operators.listings import ROOM_COLUMNS
from roomsift.operators.triage import (
    agent_authors,
    filter_offers,
    filter_seekers,
    triage,
)
from roomsift.settings import GateLimits
from roomsift.sources.run_exports import ROWS_PER_FILE, ExportSpec, RunExports
from roomsift.sources.scratch import materialize
from roomsift.sources.sinks import read_output_table, run_concurrently, write_table
from roomsift.sources.tables import POST_COLUMNS, POST_FIELDS

log = logging.getLogger(__name__)

_TRIAGED_POST_SCHEMA = (
    f"run_id bigint, group_id string, seq bigint, {POST_FIELDS}, status string"
)
_SIGHTING_ORDER = ("group_id", "seq")
_POST_EXPORTS = {
    "seekers": ExportSpec(
        "status IS NULL", [*_SIGHTING_ORDER, *POST_COLUMNS], _SIGHTING_ORDER
    ),
    "renters": ExportSpec(
        "status IS NOT NULL",
        [*_SIGHTING_ORDER, *POST_COLUMNS, "status"],
        _SIGHTING_ORDER,
    ),
}

_VISIT_ORDER = ("start_no", "hop", "link_no")
_UNREADABLE_PAGE_COLUMNS = ("fetch_id", "kind", "url", "problem")
_IS_SUSPECTED_AGENT = "owner_class = 'expected_agent'"


def export_triage(
    posts: DataFrame,
    rules: Rules,
    output_dir: str,
    overrides: Collection[str] = FEED_OVERRIDES,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``seekers``, ``renters`` and ``agent_authors``, and return the posts as written.

    ``posts`` is scanned once per segment, so pass a materialized table. Offers are labelled only once.
    """
    spark = posts.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        count = write_table(df, f"{output_dir}/{name}", file_format)
        return (
            read_output_table(spark, f"{output_dir}/{name}", df.schema, file_format),
            count,
        )

    labelled = filter_offers(posts).withColumn(
        "status", rules.offer_status("content", overrides)
    )
    total, (seekers, seeker_count), (renters, renter_count) = run_concurrently(
        spark,
        posts.count,
        lambda: write_and_reload(filter_seekers(posts), "seekers"),
        lambda: write_and_reload(labelled, "renters"),
    )
    write_table(agent_authors(renters), f"{output_dir}/agent_authors", file_format)
    remaining = seeker_count + renter_count
    log.info(
        "posts: %d read, %d without a link, %d remaining",
        total,
        total - remaining,
        remaining,
    )
    log.info("remaining posts: %d seekers, %d renters", seeker_count, renter_count)
    return renters.selectExpr(
        *posts.columns, "'renter' AS segment", "status"
    ).unionByName(
        seekers.selectExpr("*", "'seeker' AS segment"), allowMissingColumns=True
    )


def feed_exports(
    spark: SparkSession, output_dir: str, file_format: str = "parquet"
) -> RunExports:
    """Configure the per-run exports for the end-to-end feed job."""
    authors = ExportSpec(
        "status = 'agent' AND author IS NOT NULL", ["author"], counted_as="count"
    )
    return RunExports(
        spark,
        output_dir,
        _TRIAGED_POST_SCHEMA,
        {**_POST_EXPORTS, "agent_authors": authors},
        file_format,
    )


def published_post_exports(
    spark: SparkSession, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> RunExports:
    """Configure the CSV exports for accepted posts. Author counts exclude unnamed brokers."""
    authors = ExportSpec(
        "status = 'agent' AND author != ''", ["author"], counted_as="offers"
    )
    outputs = {**_POST_EXPORTS, "author_counts": authors}
    return RunExports(
        spark, output_dir, _TRIAGED_POST_SCHEMA, outputs, "csv", rows_per_file
    )


def publish_feeds(
    exports: RunExports,
    sightings: DataFrame,
    rules: Rules,
    limits: GateLimits = GateLimits(),
    overrides: Collection[str] = FEED_OVERRIDES,
) -> None:
    """Filter and triage complete feeds, then overwrite each feed's exports, even if it has no accepted posts."""
    posts = materialize(
        triage(select_accepted_posts(sightings, rules, limits), rules, overrides)
    )
    log.info("%d files published", exports.replace(sightings.select(*FEED_KEY), posts))


def portal_exports(spark: SparkSession, output_dir: str) -> RunExports:
    """Configure the per-run CSV exports for the end-to-end portal job."""
    string_fields = ", ".join(
        f"{column} string"
        for column in (*ROOM_COLUMNS, "owner_class", "kind", "problem")
    )
    bigint_fields = ", ".join(
        f"{column} bigint" for column in ("run_id", *_VISIT_ORDER, "fetch_id")
    )
    outputs = {
        "owner_rooms": ExportSpec("owner_class = 'owner'", ROOM_COLUMNS, _VISIT_ORDER),
        "suspected_agent_rooms": ExportSpec(
            _IS_SUSPECTED_AGENT, ROOM_COLUMNS, _VISIT_ORDER
        ),
        "suspected_agents": ExportSpec(
            _IS_SUSPECTED_AGENT, ["owner"], counted_as="count", by_run=False
        ),
        "unreadable_pages": ExportSpec(
            "problem IS NOT NULL", _UNREADABLE_PAGE_COLUMNS, ["fetch_id"]
        ),
    }
    return RunExports(
        spark, output_dir, f"{bigint_fields}, {string_fields}", outputs, "csv"
    )


def export_rooms(rooms: DataFrame, output_dir: str) -> None:
    """Write ``owner_rooms``, ``suspected_agent_rooms`` and ``suspected_agents`` as CSV."""
    suspected_rooms = rooms.filter(_IS_SUSPECTED_AGENT)
    agent_counts = suspected_rooms.groupBy("run_id", "owner").count()
    outputs = {
        "owner_rooms": rooms.filter("owner_class = 'owner'").select(*ROOM_COLUMNS),
        "suspected_agent_rooms": suspected_rooms.select(*ROOM_COLUMNS),
        "suspected_agents": agent_counts.orderBy(F.desc("count"), "owner", "run_id"),
    }
    counts = run_concurrently(
        rooms.sparkSession,
        *(
            partial(write_table, df, f"{output_dir}/{name}", "csv")
            for name, df in outputs.items()
        ),
    )
    log.info("exported %d owner rooms, and %d rooms of %d suspected agents", *counts)
