"""Input readers and filters shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.rules import RULE_KINDS, Rules
from roomsift.operators.groups import repartition_if_small
from roomsift.operators.pages import parse_pages
from roomsift.operators.portal import Crawls
from roomsift.settings import PAGE_CAP
from roomsift.sources.media import list_image_folders
from roomsift.sources.rule_sheet import read_rules
from roomsift.sources.scratch import materialize
from roomsift.sources.tables import read_runs, read_table


def filter_by_values(df: DataFrame, **allowed_values: Sequence) -> DataFrame:
    """Keep rows that match an allowed value in each named column. An empty sequence applies no filter."""
    for column, values in allowed_values.items():
        if values:
            df = df.filter(F.col(column).isin(*values))
    return df


def read_parsed(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read and parse the stored pages of the given kinds."""
    pages = read_table(spark, data_dir, "page_snapshots").filter(
        F.col("kind").isin(*kinds)
    )
    return parse_pages(repartition_if_small(pages), kinds)


def read_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and portal runs that stored raw HTML, adding their start ``month`` (e.g. "2025-03")."""
    runs = read_table(spark, data_dir, "crawl_runs").filter(
        "stored_as = 'html' AND job IN ('feed', 'portal')"
    )
    return runs.withColumn(
        "month",
        F.expr("format_string('%04d-%02d', year(started_at), month(started_at))"),
    )


def read_crawls(spark: SparkSession, data_dir: str, page_cap: int = PAGE_CAP) -> Crawls:
    """Read the portal runs that stored their pages as extracted fields."""
    return Crawls(
        read_runs(spark, data_dir, "portal", "fields"),
        read_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "listing_details"),
        read_table(spark, data_dir, "member_profiles"),
        page_cap,
    )


def read_portal_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Read all rules, including the profile phrases that only the portal jobs need."""
    return read_rules(spark, data_dir, RULE_KINDS)


def read_media(
    spark: SparkSession, data_dir: str, image_dir: str | None = None
) -> DataFrame:
    """Read the stored image file listing, or scan ``<image_dir>/<campaign_id>`` if ``image_dir`` is given."""
    if image_dir is None:
        return read_table(spark, data_dir, "media_files")
    folders = read_table(spark, data_dir, "campaigns").select(
        "campaign_id", F.concat_ws("/", F.lit(image_dir), "campaign_id").alias("folder")
    )
    return materialize(list_image_folders(folders))
