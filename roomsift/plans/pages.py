"""Extraction jobs, one per kind of stored page. Malformed pages never fail a job."""

from pyspark.sql import DataFrame, SparkSession

from roomsift.operators.groups import repartition_if_small
from roomsift.operators.pages import (
    extraction_health,
    feed_articles,
    listing_fields,
    parse_pages,
    permalink_posts,
    profile_texts,
    search_results,
)
from roomsift.plans.inputs import read_parsed
from roomsift.sources.tables import read_table


def feed_post_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per article from the stored feed pages, in sighting order."""
    return feed_articles(
        repartition_if_small(read_table(spark, data_dir, "page_snapshots"))
    )


def permalink_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and ordered photo URLs from each stored permalink page."""
    return permalink_posts(read_parsed(spark, data_dir, "permalink")).drop("fetched_at")


def search_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ordered listing links and the last pagination link from each stored search page."""
    return search_results(read_parsed(spark, data_dir, "search")).drop("fetched_at")


def listing_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, poster, text, condo, price, sizes and profile handle from each stored listing page."""
    return listing_fields(read_parsed(spark, data_dir, "detail")).drop("fetched_at")


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID and text from each stored member profile page."""
    return profile_texts(read_parsed(spark, data_dir, "profile")).drop("fetched_at")


def page_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empty extraction rate by page kind and day, which can indicate blocking or markup changes."""
    return extraction_health(
        parse_pages(repartition_if_small(read_table(spark, data_dir, "page_snapshots")))
    )
