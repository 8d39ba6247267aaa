"""Streaming job that tracks the delivery status of published posts."""

from pyspark.sql import DataFrame, SparkSession

from roomsift.functions.columns import alias_columns
from roomsift.operators.delivery import POST_KEY, summarize_attempts
from roomsift.streaming.job import StreamJob

POST_STATUS_SCHEMA = """
    campaign_id bigint, room string, group_url string, attempts bigint,
    last struct<attempted_at timestamp_ntz, run_id bigint, seq bigint, success boolean>"""


class DeliveryStatus(StreamJob):
    """Keeps each post's latest attempt in ``posts`` and reports the progress of every campaign.

    Each micro-batch writes only the posts it affects. Out-of-order and duplicate attempts are supported.
    """

    source_table = "delivery_attempts"
    row_key = "run_id bigint, seq bigint"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.posts = self.table("post_status", POST_STATUS_SCHEMA, _merge_statuses)

    def store(self, batch_df: DataFrame, layer_number: int) -> None:
        self.posts.add(layer_number, summarize_attempts(batch_df, POST_KEY))

    def result(self) -> DataFrame:
        progress_aggs = alias_columns(
            posts="count(*)",
            succeeded="count_if(last.success)",
            failed="count_if(NOT last.success)",
            attempts="sum(attempts)",
            last_attempted_at="max(last.attempted_at)",
        )
        return self.posts.read().groupBy("campaign_id").agg(*progress_aggs)


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy(*POST_KEY).agg(
        *alias_columns(attempts="sum(attempts)", last="max(last)")
    )
