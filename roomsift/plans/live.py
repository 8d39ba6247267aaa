"""Entry point for running streaming jobs by name."""

from pyspark.sql import DataFrame, SparkSession

from roomsift.settings import DAYS_LIMIT, POST_CAP, STALE_TOLERANCE, GateLimits
from roomsift.sources.rule_sheet import read_rules
from roomsift.sources.tables import read_table
from roomsift.streaming.delivery import DeliveryStatus
from roomsift.streaming.gate import StreamingGate
from roomsift.streaming.pages import PageIngest
from roomsift.streaming.sightings import (
    HourlyCounts,
    LateSightings,
    NewOwnerPosts,
    SightingIngest,
)


def stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    name: str,
    inbox: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    partitions: int | None = None,
    post_cap: int = POST_CAP,
    days_limit: int = DAYS_LIMIT,
    stale_tolerance: int = STALE_TOLERANCE,
) -> DataFrame:
    """Run a streaming job over the files that arrive in ``inbox``, resuming from its checkpoint.

    ``name`` is one of ingest, feed_gate, late_sightings, hourly_counts, new_owner_posts,
    page_ingest and delivery_status. Rules and saved posts are read from ``data_dir``. The job stops after
    processing all available files, unless ``every`` sets a trigger interval such as "1 minute".
    """
    job_dir = f"{output_dir}/{name}"
    match name:
        case "ingest":
            job = SightingIngest(
                spark, job_dir, read_rules(spark, data_dir), days_limit
            )
        case "feed_gate":
            limits = GateLimits(post_cap, days_limit, stale_tolerance)
            job = StreamingGate(spark, job_dir, read_rules(spark, data_dir), limits)
        case "late_sightings":
            job = LateSightings(spark, job_dir)
        case "hourly_counts":
            job = HourlyCounts(spark, job_dir, read_rules(spark, data_dir))
        case "new_owner_posts":
            saved_posts = read_table(spark, data_dir, "saved_posts")
            job = NewOwnerPosts(
                spark, job_dir, read_rules(spark, data_dir), saved_posts
            )
        case "page_ingest":
            job = PageIngest(spark, job_dir)
        case "delivery_status":
            job = DeliveryStatus(spark, job_dir)
        case _:
            raise ValueError(f"there is no streaming job named {name}")
    job.run(inbox, every=every, files_per_batch=files_per_batch, partitions=partitions)
    return job.result()
