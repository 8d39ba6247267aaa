"""Streaming jobs that process incoming feed sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.dates import seconds_between
from roomsift.functions.rules import Rules
from roomsift.operators.feed import (
    FEED_KEY,
    HAS_LINK,
    SIGHTING_KEY,
    filter_valid_sightings,
    with_stale_flag,
)
from roomsift.operators.groups import (
    SkewAwareWindow,
    first_per_key,
    max_preceding,
    top_per_key,
)
from roomsift.operators.joins import lookup
from roomsift.operators.triage import IS_OFFER, is_owner_offer
from roomsift.settings import DAYS_LIMIT, ALLOWED_LATENESS
from roomsift.sources.layered import LayeredTable
from roomsift.sources.scratch import create_scratch_folder
from roomsift.sources.sinks import run_concurrently
from roomsift.sources.tables import POST_COLUMNS, POST_FIELDS, SCHEMAS
from roomsift.streaming.job import StreamJob

SIGHTING_FIELDS = "run_id bigint, group_id string, seq bigint"


class SightingIngest(StreamJob):
    """Filters and stores incoming sightings, and quarantines rows that have an error.

    Handles out-of-order files and arbitrarily late duplicates.
    """

    source_table = "feed_sightings"
    row_key = SIGHTING_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: Rules,
        days_limit: int = DAYS_LIMIT,
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules, self.days_limit = rules, days_limit
        self.posts = self.table(
            "sightings", f"{SIGHTING_FIELDS}, {POST_FIELDS}, stale boolean"
        )
        self.quarantine = self.table("quarantine", SCHEMAS["feed_sightings"])

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        should_store = F.isnotnull("error") | (
            F.expr(HAS_LINK) & ~self.rules.blocks_post()
        )
        return arrivals.filter(should_store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = with_stale_flag(batch_df.filter("error IS NULL"), self.days_limit)
        run_concurrently(
            self.spark,
            lambda: self.posts.add(
                batch_id, valid_df.select(*SIGHTING_KEY, *POST_COLUMNS, "stale")
            ),
            lambda: self.quarantine.add(batch_id, batch_df.filter("error IS NOT NULL")),
        )

    def result(self) -> DataFrame:
        return self.posts.read().select(
            *SIGHTING_KEY, "date", "stale", *POST_COLUMNS[1:]
        )


class HourlyCounts(StreamJob):
    """Counts sightings, failures, broker rejections and offers per group and fetch hour.

    Sightings delayed by more than ``allowance`` go to the "too_late" table instead. Lateness is
    evaluated per row, so it does not depend on batch boundaries or file arrival order.
    """

    source_table = "feed_sightings"
    row_key = SIGHTING_FIELDS
    COUNTS = ("sightings", "failed", "blocked", "offers")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: Rules,
        allowance: str = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules, self.allowance = rules, allowance
        count_fields = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.counts = self.table(
            "hourly_counts",
            f"group_id string, hour_start timestamp_ntz, {count_fields}",
            self._add_up,
        )
        self.too_late = self.table(
            "too_late",
            f"{SIGHTING_FIELDS}, fetched_at timestamp_ntz, received_at timestamp_ntz",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        category = (
            F.when(F.isnotnull("error"), "failed")
            .when(self.rules.blocks_post(), "blocked")
            .when(F.expr(IS_OFFER), "offers")
        )
        return arrivals.select(
            *SIGHTING_KEY, "fetched_at", "received_at", category.alias("counted_as")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = f"received_at <= fetched_at + INTERVAL {self.allowance}"
        increments_df = batch_df.filter(is_on_time).selectExpr(
            "group_id",
            "to_timestamp_ntz(date(fetched_at)) + make_dt_interval(0, hour(fetched_at)) AS hour_start",
            "1L AS sightings",
            *(f"bigint(counted_as <=> '{name}') AS {name}" for name in self.COUNTS[1:]),
        )
        late_df = batch_df.filter(f"NOT ({is_on_time})").drop("counted_as")
        run_concurrently(
            self.spark,
            lambda: self.counts.add(batch_id, self._add_up(increments_df)),
            lambda: self.too_late.add(batch_id, late_df),
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        sums = alias_columns(**{name: f"sum({name})" for name in self.COUNTS})
        return counts_df.groupBy("group_id", "hour_start").agg(*sums)


class LateSightings(StreamJob):
    """Records sightings that arrive out of ``seq`` order, so the gate can be rerun for their feed.

    Files must arrive in ``received_at`` order. Only two high-water marks are kept per feed: the top
    two values of the maximum ``seq`` per arrival timestamp. The second is needed for rows that share
    the first mark's timestamp but fall into the next batch. The marks are stored in a table rather
    than in per-feed streaming state, so a hot feed can be processed by many tasks in parallel.
    """

    source_table = "feed_sightings"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        base_schema = f"{SIGHTING_FIELDS}, received_at timestamp_ntz"
        self.marks = self.table(
            "feed_marks", base_schema, _get_high_water_marks, sorted_by="run_id"
        )
        self.late = self.table(
            "late_sightings",
            f"{base_schema}, highest_seq bigint, delay_seconds bigint",
            sorted_by="run_id",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        delay = seconds_between(F.col("fetched_at"), F.col("received_at"))
        return arrivals.select(
            *SIGHTING_KEY, "received_at", delay.alias("delay_seconds")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window = SkewAwareWindow.measure(batch_df, FEED_KEY)
        marks_df = self.marks.matching(batch_df, FEED_KEY, batch_id)
        combined_df = window.gather(
            batch_df.unionByName(marks_df, allowMissingColumns=True)
        ).distinct()
        # Break timestamp ties by seq so rows received together cannot mark each other as late.
        scanned_df = window.scan(
            combined_df, ["received_at", "seq"], highest_seq=max_preceding("seq")
        )
        late_df = scanned_df.filter("highest_seq > seq AND delay_seconds IS NOT NULL")
        existing_df = self.late.matching(batch_df, FEED_KEY, batch_id)
        new_late_df = late_df.join(existing_df, list(SIGHTING_KEY), "left_anti")
        run_concurrently(
            self.spark,
            lambda: self.late.add(batch_id, new_late_df),
            lambda: self.marks.add(batch_id, _get_high_water_marks(batch_df)),
        )

    def result(self) -> DataFrame:
        return self.late.read().drop("received_at")


def _get_high_water_marks(arrivals: DataFrame) -> DataFrame:
    max_seq_df = arrivals.groupBy(*FEED_KEY, "received_at").agg(
        F.max("seq").alias("seq")
    )
    return top_per_key(max_seq_df, FEED_KEY, [F.desc("seq")], 2, "place").drop("place")


class NewOwnerPosts(StreamJob):
    """Emits one alert for each owner offer that has not already been saved or alerted on.

    Files must arrive in ``received_at`` order. The alerts table also serves as deduplication state.
    Both it and a copy of the saved links are indexed by link, so each batch reads only the relevant subset.
    """

    source_table = "feed_sightings"

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules, saved_posts: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules = rules
        self.saved = LayeredTable(
            spark,
            create_scratch_folder(spark),
            "post_link string",
            sorted_by="post_link",
        )
        self.saved.add(0, saved_posts.select("post_link").distinct())
        self.alerts = self.table(
            "alerts",
            f"post_link string, {SIGHTING_FIELDS}, received_at timestamp_ntz, "
            "author string, content string",
            sorted_by="post_link",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        offers_df = filter_valid_sightings(
            arrivals.filter(HAS_LINK), self.rules
        ).filter(is_owner_offer(self.rules))
        return offers_df.select(
            "post_link", *SIGHTING_KEY, "received_at", "author", "content"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerted_links_df = self.alerts.matching(
            batch_df, ["post_link"], batch_id
        ).select("post_link")
        known_links_df = self.saved.matching(batch_df, ["post_link"], 1).union(
            alerted_links_df
        )
        new_posts_df = lookup(batch_df, known_links_df, ["post_link"], "left_anti")
        self.alerts.add(
            batch_id,
            first_per_key(new_posts_df, ["post_link"], ["received_at", *SIGHTING_KEY]),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
