"""The input tables and their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

POST_COLUMNS = ("date", "author", "shared_author", "content", "post_link", "post_id")
POST_FIELDS = ", ".join(f"{column} string" for column in POST_COLUMNS)

SCHEMAS = {
    "rule_sheet": """
        sheet_row bigint, agent_name string, name_fragment string, owner_phrase string,
        agent_phrase string, profile_phrase string""",
    "crawl_runs": """
        run_id bigint, job string, stored_as string, started_at timestamp_ntz,
        finished_at timestamp_ntz, targets array<string>""",
    "feed_sightings": """
        run_id bigint, group_id string, seq bigint, fetched_at timestamp_ntz,
        received_at timestamp_ntz, date_label string, author string, shared_author string,
        content string, post_link string, post_id string, error string""",
    "saved_posts": f"""
        row_id bigint, run_id bigint, group_id string, saved_at timestamp_ntz, {POST_FIELDS},
        review_label string""",
    "post_csv_files": "file_id bigint, exported_at timestamp_ntz, csv_text string",
    "page_snapshots": """
        fetch_id bigint, run_id bigint, kind string, url string, group_id string,
        page_seq bigint, fetched_at timestamp_ntz, html string""",
    "search_pages": """
        fetch_id bigint, run_id bigint, url string, fetched_at timestamp_ntz,
        links array<string>, next_text string, next_url string""",
    "listing_details": """
        fetch_id bigint, run_id bigint, url string, fetched_at timestamp_ntz, has_detail boolean,
        title string, owner string, content string, condo_name string, price_text string,
        properties array<string>, onclick string""",
    "member_profiles": """
        fetch_id bigint, run_id bigint, profile_id string, fetched_at timestamp_ntz,
        profile_text string""",
    "campaigns": """
        campaign_id bigint, created_at timestamp_ntz, group_ids array<string>,
        messages array<string>, footer string, image_paths array<string>, source_url string""",
    "media_files": """
        campaign_id bigint, path string, is_dir boolean, size_bytes bigint,
        modified_at timestamp_ntz""",
    "delivery_attempts": """
        run_id bigint, seq bigint, campaign_id bigint, room string, group_url string,
        success boolean, attempted_at timestamp_ntz""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_runs(
    spark: SparkSession, data_dir: str, job: str, stored_as: str
) -> DataFrame:
    """Read the crawl runs for the given collector job and storage format."""
    runs_df = read_table(spark, data_dir, "crawl_runs")
    return runs_df.filter((runs_df.job == job) & (runs_df.stored_as == stored_as))


def stream_table(
    spark: SparkSession, inbox: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox``, regardless of age, with the schema of the table ``name``."""
    # By default Spark skips files over a week older than the newest one, which would drop backfills.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "1000000d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def read_files(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the given Parquet files or folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a typed DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
