"""Triage jobs and reports for saved and exported posts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomsift.functions.rules import SINGLE_OVERRIDE
from roomsift.operators.triage import (
    agent_authors,
    audit_posts,
    daily_demand,
    mass_posted_offers,
    status_summary,
    triage,
)
from roomsift.plans.exports import export_triage
from roomsift.sources.csv_splits import RECORD_BYTES, SPLIT_BYTES
from roomsift.sources.post_csv import parse_post_csv_texts, read_post_csv_folder
from roomsift.sources.rule_sheet import read_overrides, read_rules
from roomsift.sources.scratch import create_scratch_folder, store
from roomsift.sources.sinks import write_table
from roomsift.sources.tables import POST_COLUMNS, read_table

log = logging.getLogger(__name__)


def post_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet",
    overrides_file: str | None = None,
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> DataFrame:
    """Split saved posts into seekers and offers, label the offers, and export the results."""
    posts = read_table(spark, data_dir, "saved_posts").select(
        "row_id", "run_id", *POST_COLUMNS
    )
    output_dir = output_dir or create_scratch_folder(spark)
    rules = read_rules(spark, data_dir, rule_csv=rule_csv, rule_titles=rule_titles)
    return export_triage(
        posts, rules, output_dir, read_overrides(spark, overrides_file), file_format
    )


def posts_csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
    record_bytes: int = RECORD_BYTES,
) -> DataFrame:
    """Load exported CSV files of posts into typed rows and quarantine the malformed records.

    Reads from ``csv_dir`` if given, otherwise from the ``post_csv_files`` table. ``split_bytes`` is the
    input split size per task. A quoted field larger than ``record_bytes`` may be treated as malformed.
    """
    if csv_dir:
        parsed = read_post_csv_folder(spark, csv_dir, split_bytes, record_bytes)
    else:
        parsed = parse_post_csv_texts(read_table(spark, data_dir, "post_csv_files"))
    output_dir = output_dir or create_scratch_folder(spark)
    records = store(parsed, output_dir, "csv_records")
    invalid = records.filter("NOT valid").select("file_id", "file", "record")
    log.info(
        "%d invalid records set aside",
        write_table(invalid, f"{output_dir}/invalid_records"),
    )
    return records.drop("file", "record")


def csv_post_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Triage the posts of exported CSV files into three CSV outputs, with the single override."""
    output_dir = output_dir or create_scratch_folder(spark)
    rules = read_rules(spark, data_dir)
    posts = (
        posts_csv_scan(spark, data_dir, output_dir, csv_dir=csv_dir)
        .filter("valid")
        .drop("valid")
    )
    export_triage(posts, rules, output_dir, SINGLE_OVERRIDE, "csv")
    return triage(posts, rules, SINGLE_OVERRIDE)


def triage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved posts per run: total, missing a link, and seekers and renters among linked posts."""
    return audit_posts(read_table(spark, data_dir, "saved_posts"), ["run_id"])


def offer_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and distinct authors by status (owner, broker or neither)."""
    return status_summary(
        read_table(spark, data_dir, "saved_posts"), read_rules(spark, data_dir)
    )


def agent_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker-classified offers per author, sorted by count descending."""
    posts = read_table(spark, data_dir, "saved_posts")
    return agent_authors(triage(posts, read_rules(spark, data_dir)))


def group_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seeker and offer counts per group and day to show which groups are worth posting in."""
    return daily_demand(
        read_table(spark, data_dir, "saved_posts"), read_rules(spark, data_dir)
    )


def cross_group_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers posted with identical text in multiple groups, which indicates mass posting."""
    return mass_posted_offers(read_table(spark, data_dir, "saved_posts"))
