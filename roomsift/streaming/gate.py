"""Streaming version of the feed gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.rules import Rules
from roomsift.operators.feed import (
    ACCEPTED_COLUMNS,
    FEED_KEY,
    SIGHTING_KEY,
    rank_stale_sightings,
    posts_before_cutoff,
    filter_valid_sightings,
    with_stale_flag,
)
from roomsift.operators.groups import SMALL_GROUP_ROWS, SkewAwareWindow, last_per_key
from roomsift.operators.joins import lookup
from roomsift.settings import GateLimits
from roomsift.sources.tables import POST_COLUMNS, POST_FIELDS
from roomsift.streaming.job import StreamJob, cached
from roomsift.streaming.sightings import SIGHTING_FIELDS

ACCEPTED_POST_SCHEMA = f"{SIGHTING_FIELDS}, accepted_no bigint, {POST_FIELDS}"
FEED_STATE_SCHEMA = """
    run_id bigint, group_id string, last_seq bigint,
    memory array<struct<seq bigint, post_link string, stale boolean>>"""

# Sentinel last_seq for a feed that has ended. No seq can exceed it, so the feed never reopens.
END_OF_FEED_SEQ = 2**63 - 1

_IS_NEW = "last_seq IS NULL OR seq > last_seq"


class StreamingGate(StreamJob):
    """Accepts the same posts as the batch gate, provided each feed's sightings arrive in ``seq`` order.

    A feed's state holds only its accepted and stale sightings, so its size is bounded by the limits.
    Each micro-batch is evaluated together with that state, and sightings up to ``last_seq`` are ignored.
    State is stored in a table rather than as per-key state in order to reuse the batch gate's operators,
    which split a skewed feed across many tasks. The text of all other feeds is shuffled once.
    """

    source_table = "feed_sightings"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: Rules,
        limits: GateLimits = GateLimits(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules, self.limits = rules, limits
        self.posts = self.table("accepted_posts", ACCEPTED_POST_SCHEMA)
        self.feeds = self.table(
            "feed_state", FEED_STATE_SCHEMA, _get_latest_states, sorted_by="run_id"
        )

    def prepare(self, input_df: DataFrame) -> DataFrame:
        flagged_df = with_stale_flag(
            filter_valid_sightings(input_df, self.rules), self.limits.days_limit
        )
        return flagged_df.select(*SIGHTING_KEY, "stale", *POST_COLUMNS)

    def store(self, batch_df: DataFrame, layer_number: int) -> None:
        stored_states_df = self.feeds.matching(batch_df, FEED_KEY, layer_number)
        with cached(_get_latest_states(stored_states_df)) as states:
            history_df = states.selectExpr(*FEED_KEY, "last_seq", "inline(memory)")
            new_sightings_df = lookup(
                batch_df, states.drop("memory"), FEED_KEY, "left"
            ).filter(_IS_NEW)
            sightings_df = new_sightings_df.unionByName(
                history_df, allowMissingColumns=True
            )
            with cached(rank_stale_sightings(sightings_df, self.limits)) as stale_df:
                self.posts.add(
                    layer_number, self._new_posts(batch_df, states, stale_df)
                )
                new_posts_df = self.posts.read_unfolded(
                    layer_number + 1, since=layer_number
                )
                accepted_df = new_posts_df.unionByName(
                    history_df.filter("NOT stale"), allowMissingColumns=True
                )
                self.feeds.add(layer_number, self._next_states(accepted_df, stale_df))

    def result(self) -> DataFrame:
        return self.posts.read()

    def _new_posts(
        self, batch_df: DataFrame, states: DataFrame, stale_df: DataFrame
    ) -> DataFrame:
        """Return the batch's accepted posts. State is unioned in because a join would shuffle the text again."""

        def select_accepted_posts(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
            partitioned_df = (
                df if window.split else df.repartition(num_partitions, *FEED_KEY)
            )
            with_last_seq_df = window.overall(
                partitioned_df, last_seq=F.max("state_seq")
            )
            sightings_df = with_last_seq_df.filter(
                f"state_seq IS NOT NULL OR {_IS_NEW}"
            )
            return (
                posts_before_cutoff(sightings_df, stale_df, self.limits)
                .filter(_IS_NEW)
                .select(*ACCEPTED_COLUMNS)
            )

        # An ended feed has no sightings in its state, so inline_outer emits one row with a null link.
        history_df = states.selectExpr(
            *FEED_KEY, "last_seq AS state_seq", "inline_outer(memory)"
        )
        combined_df = batch_df.unionByName(history_df, allowMissingColumns=True)
        # Use more partitions for a large batch so that each task can sort its text in memory.
        default_partitions = int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            default_partitions, combined_df.count() // SMALL_GROUP_ROWS + 1
        )
        return SkewAwareWindow.measure(batch_df, FEED_KEY).apart(
            combined_df, select_accepted_posts
        )

    def _next_states(self, accepted_df: DataFrame, stale_df: DataFrame) -> DataFrame:
        tracked_df = stale_df.selectExpr(
            *SIGHTING_KEY, "NULL AS post_link", "true AS stale"
        ).unionByName(
            accepted_df.selectExpr(*SIGHTING_KEY, "post_link", "false AS stale")
        )
        has_ended = f"count(post_link) = {self.limits.post_cap} OR count_if(stale) = {self.limits.ending_stale}"
        state_aggs = alias_columns(
            last_seq=f"if({has_ended}, {END_OF_FEED_SEQ}, max(seq))",
            memory=f"if({has_ended}, NULL, collect_list((seq, post_link, stale)))",
        )
        return tracked_df.groupBy(*FEED_KEY).agg(*state_aggs)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, FEED_KEY, ["last_seq"])
