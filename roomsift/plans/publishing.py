"""Jobs that plan ad posts and reposts and report on delivery attempts. Nothing is sent."""

import logging

from pyspark.sql import DataFrame, SparkSession

from roomsift.functions.urls import SOCIAL_SITE
from roomsift.operators.campaigns import (
    ROOM_KEY,
    check_recorded_images,
    check_pairing,
    plan_posts,
    plan_reposts,
    rooms_with_images,
)
from roomsift.operators.delivery import (
    group_health,
    compute_run_durations,
    target_outcomes,
    undelivered_posts,
)
from roomsift.plans.inputs import read_media
from roomsift.sources.scratch import create_scratch_folder, store
from roomsift.sources.sinks import write_table
from roomsift.sources.tables import read_table

log = logging.getLogger(__name__)


def room_images(
    spark: SparkSession, data_dir: str, *, image_dir: str | None = None
) -> DataFrame:
    """Return each campaign's rooms, numbered in order, with images sorted by file name.

    If ``image_dir`` is set, images are listed from ``<image_dir>/<campaign_id>/<room>/`` instead
    of the stored file listing.
    """
    return rooms_with_images(read_media(spark, data_dir, image_dir))


def room_message_zip(
    spark: SparkSession, data_dir: str, *, image_dir: str | None = None
) -> DataFrame:
    """Pair rooms with ad messages by position and flag misaligned, missing and extra messages."""
    rooms = room_images(spark, data_dir, image_dir=image_dir)
    return check_pairing(read_table(spark, data_dir, "campaigns"), rooms)


def existing_media(
    spark: SparkSession, data_dir: str, *, image_dir: str | None = None
) -> DataFrame:
    """Split each room's recorded image paths into existing and missing files."""
    campaigns = read_table(spark, data_dir, "campaigns")
    return check_recorded_images(campaigns, read_media(spark, data_dir, image_dir))


def publication_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    image_dir: str | None = None,
    site: str = SOCIAL_SITE,
) -> DataFrame:
    """Plan one post, with message, footer and images, for every room and target group."""
    output_dir = output_dir or create_scratch_folder(spark)
    plan = store(
        _build_post_plan(spark, data_dir, image_dir, site),
        output_dir,
        "publication_plan",
    )
    rooms_without_message = (
        plan.filter("error IS NOT NULL").select(*ROOM_KEY).distinct()
    )
    log.info(
        "%d rooms have no message",
        write_table(rooms_without_message, f"{output_dir}/rooms_without_message"),
    )
    return plan


def publication_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    image_dir: str | None = None,
    site: str = SOCIAL_SITE,
) -> DataFrame:
    """Return the planned posts not yet delivered, so a restart does not send duplicates."""
    attempts = read_table(spark, data_dir, "delivery_attempts")
    pending_posts = undelivered_posts(
        _build_post_plan(spark, data_dir, image_dir, site), attempts
    )
    return store(pending_posts, output_dir, "remaining_posts")


def _build_post_plan(
    spark: SparkSession, data_dir: str, image_dir: str | None, site: str
) -> DataFrame:
    rooms = room_images(spark, data_dir, image_dir=image_dir)
    return plan_posts(read_table(spark, data_dir, "campaigns"), rooms, site)


def repost_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: str = SOCIAL_SITE,
) -> DataFrame:
    """Plan a repost of a stored post's text and images to every target group."""
    campaigns = read_table(spark, data_dir, "campaigns")
    plan = plan_reposts(campaigns, read_table(spark, data_dir, "page_snapshots"), site)
    return store(plan, output_dir, "repost_plan")


def delivery_outcomes(
    spark: SparkSession, data_dir: str, *, site: str = SOCIAL_SITE
) -> DataFrame:
    """Report whether the latest delivery attempt succeeded for each campaign and target group."""
    attempts = read_table(spark, data_dir, "delivery_attempts")
    return target_outcomes(read_table(spark, data_dir, "campaigns"), attempts, site)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each posting run."""
    return compute_run_durations(read_table(spark, data_dir, "delivery_attempts"))


def group_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery success rate and consecutive failures for each group."""
    return group_health(read_table(spark, data_dir, "delivery_attempts"))
