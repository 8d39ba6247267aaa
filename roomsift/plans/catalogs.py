"""Tables maintained across runs: the post logs, the post and listing catalogs, and the price history.

The logs accept partial or complete runs. The other tables require complete runs and reject a run that
has changed. Loads are idempotent and may arrive in any order. They are also atomic: an interrupted load
leaves the table unchanged. Each load writes only the affected keys.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.rules import Rules
from roomsift.operators import history
from roomsift.operators.feed import FEED_KEY, SIGHTING_KEY, select_accepted_posts
from roomsift.operators.joins import lookup
from roomsift.session import changed_settings
from roomsift.settings import GateLimits
from roomsift.sources.layered import LayeredTable, RunTable
from roomsift.sources.logs import KeyedLog
from roomsift.sources.rule_sheet import read_rules
from roomsift.sources.scratch import materialize
from roomsift.sources.tables import POST_COLUMNS, POST_FIELDS, read_table

log = logging.getLogger(__name__)


class RawPostLog:
    """Append-only log of every run's accepted posts. Posts are not deduplicated across runs or groups."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        feed_key_fields = "run_id bigint, group_id string"
        self._log = KeyedLog(
            spark,
            path,
            f"{feed_key_fields}, {POST_FIELDS}",
            f"{feed_key_fields}, post string",
        )

    def append(self, posts: DataFrame, key: str = "post_link") -> int:
        """Append posts from a materialized table that are new to their feed, and return the number added.

        ``key`` uniquely identifies a post within a feed. Use "row_id" for saved posts, which may
        contain duplicate links.
        """
        post_key = F.concat_ws("=", F.lit(key), key).alias("post")
        return self._log.append(posts.select(*FEED_KEY, *POST_COLUMNS, post_key))

    def read(self) -> DataFrame:
        """Return the logged posts."""
        return self._log.rows.read()

    def summary(self) -> DataFrame:
        """Count the posts, distinct links and content characters logged per run and group."""
        agg_exprs = alias_columns(
            posts="count(*)",
            links="count(DISTINCT post_link)",
            content_chars="sum(nvl(length(content), 0))",
        )
        return self.read().groupBy(*FEED_KEY).agg(*agg_exprs)


class FeedLog:
    """Change log of accepted posts from runs that may be in progress, updated as late sightings arrive.

    A post displaced by a late-arriving sighting is soft-deleted, with the load number recorded in
    ``withdrawn_load``. Only a post's first entry stores its text columns, so a load never has to read
    previously logged text.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        entry_schema = f"""
            run_id bigint, group_id string, seq bigint, logged_load bigint, withdrawn_load bigint,
            {POST_FIELDS}, changed_load bigint"""
        self._entries = LayeredTable(
            spark, path, entry_schema, _current_entries, sorted_by="run_id"
        )

    def load(
        self, sightings: DataFrame, rules: Rules, limits: GateLimits = GateLimits()
    ) -> None:
        """Load ``sightings``, which must contain all sightings to date for the runs it covers.

        Loads are numbered from 1, and only changes are written. A withdrawn post is restored if it
        is accepted again, which can only happen under different rules.
        """
        layer_no = self._entries.next_number()
        stored_entries = self._entries.matching(
            sightings, ["run_id"], layer_no
        ).repartition(*FEED_KEY)
        existing = self._entries.fold(stored_entries).selectExpr(
            *SIGHTING_KEY, "(logged_load, withdrawn_load) AS old"
        )
        accepted = select_accepted_posts(sightings, rules, limits).selectExpr(
            *SIGHTING_KEY, "struct(*) AS new"
        )
        changes = (
            accepted.join(existing, list(SIGHTING_KEY), "full")
            .filter(
                "(new IS NOT NULL) != (old IS NOT NULL AND old.withdrawn_load IS NULL)"
            )
            .withColumn("changed_load", F.lit(layer_no + 1).cast("long"))
            .selectExpr(
                *SIGHTING_KEY,
                "nvl(old.logged_load, changed_load) AS logged_load",
                "if(new IS NULL, changed_load, NULL) AS withdrawn_load",
                *(
                    f"if(old IS NULL, new.{column}, NULL) AS {column}"
                    for column in POST_COLUMNS
                ),
                "changed_load",
            )
        )
        # Accepted posts are already partitioned by feed; let the join reuse that to avoid a second shuffle.
        copartition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        with changed_settings(changes.sparkSession, copartition_conf):
            self._entries.add(layer_no, changes)

    def read(self) -> DataFrame:
        """Return every logged sighting, including withdrawn ones."""
        return self._entries.read().drop("changed_load")


def _current_entries(entries: DataFrame) -> DataFrame:
    """Return each sighting's first entry, which holds the text columns, updated with its latest state."""
    window = Window.partitionBy(*SIGHTING_KEY).orderBy("changed_load")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_state = {
        name: F.last(name).over(full_window).alias(name)
        for name in ("withdrawn_load", "changed_load")
    }
    columns = (latest_state.get(name, name) for name in entries.columns)
    return (
        entries.select(*columns, F.row_number().over(window).alias("_no"))
        .filter("_no = 1")
        .drop("_no")
    )


class PostCatalog:
    """Catalog with one current, triaged row per post link."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RunTable(
            spark, path, history.POST_ENTRY_SCHEMA, history.merge_post_entries
        )

    def merge(self, saved_posts: DataFrame, rules: Rules) -> int:
        """Upsert posts by link and return the number of new runs."""
        return self._table.load(saved_posts, partial(history.post_entries, rules=rules))

    def read(self) -> DataFrame:
        """Return the current post catalog."""
        return self._table.read()


class ListingCatalog:
    """The current state of every portal listing, including those that were taken down."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RunTable(
            spark, path, history.LISTING_ENTRY_SCHEMA, history.merge_listing_entries
        )

    def merge(self, details: DataFrame) -> int:
        """Upsert and deactivate listings, and return the number of new runs."""
        return self._table.load(details, history.listing_entries)

    def read(self) -> DataFrame:
        """Return the current listing catalog."""
        return history.flatten_listing_entries(self._table.read())


class PriceHistory:
    """Effective-dated (SCD Type 2) history of each listing's asking rent.

    A late-arriving run can split a version in two, so the price readings are also stored, sorted by
    URL. Each load rebuilds versions only for the affected URLs. Versions are written before the
    readings and become visible only once the readings are committed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._readings = RunTable(
            spark, f"{path}/readings", history.PRICE_READING_SCHEMA, sorted_by="url"
        )
        self._versions = LayeredTable(
            spark,
            f"{path}/versions",
            f"{history.PRICE_VERSION_SCHEMA}, load_no int",
            _get_latest_versions,
        )

    def merge(self, details: DataFrame) -> int:
        """Merge new and late-arriving runs into the history, and return the number of runs added."""
        return self._readings.load(details, self._rebuild_versions)

    def _rebuild_versions(self, new_details: DataFrame) -> DataFrame:
        load_no = self._readings.rows.next_number()
        new_readings = materialize(history.extract_price_readings(new_details))
        existing_readings = self._readings.rows.matching(new_readings, ["url"], load_no)
        rebuilt_versions = history.build_price_versions(
            new_readings.unionByName(existing_readings)
        )
        self._versions.put(
            load_no, rebuilt_versions.withColumn("load_no", F.lit(load_no))
        )
        return new_readings

    def read(self) -> DataFrame:
        """Return the committed price history."""
        return self._versions.read(self._readings.rows.next_number()).drop("load_no")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_loads = versions.groupBy("url").agg(F.max("load_no").alias("load_no"))
    return lookup(versions, latest_loads, ["url", "load_no"]).select(*versions.columns)


def update_raw_log(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Append the saved posts and accepted sightings in ``data_dir`` to the raw log."""
    raw_log = RawPostLog(spark, f"{output_dir}/raw_posts")
    imported_count = raw_log.append(
        read_table(spark, data_dir, "saved_posts"), key="row_id"
    )
    accepted = select_accepted_posts(
        read_table(spark, data_dir, "feed_sightings"), read_rules(spark, data_dir)
    )
    log.info(
        "%d posts added to the raw log",
        imported_count + raw_log.append(materialize(accepted)),
    )
    return raw_log.summary()


def update_feed_log(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Update the feed log with the sightings in ``data_dir``, whose runs may still be in progress."""
    feed_log = FeedLog(spark, f"{output_dir}/feed_log")
    feed_log.load(
        read_table(spark, data_dir, "feed_sightings"), read_rules(spark, data_dir)
    )
    return feed_log.read()


def update_post_catalog(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge the saved posts in ``data_dir`` into the post catalog."""
    catalog = PostCatalog(spark, f"{output_dir}/post_catalog")
    new_run_count = catalog.merge(
        read_table(spark, data_dir, "saved_posts"), read_rules(spark, data_dir)
    )
    log.info("%d runs merged into the post catalogue", new_run_count)
    return catalog.read()


def update_listing_catalog(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge the listing details in ``data_dir`` into the listing catalog."""
    catalog = ListingCatalog(spark, f"{output_dir}/listing_catalog")
    new_run_count = catalog.merge(read_table(spark, data_dir, "listing_details"))
    log.info("%d runs merged into the listing catalogue", new_run_count)
    return catalog.read()


def update_price_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge the listing details in ``data_dir`` into the price history."""
    price_history = PriceHistory(spark, f"{output_dir}/price_history")
    new_run_count = price_history.merge(read_table(spark, data_dir, "listing_details"))
    log.info("%d runs merged into the price history", new_run_count)
    return price_history.read()
