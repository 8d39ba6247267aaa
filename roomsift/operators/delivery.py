"""Delivery metrics for runs, groups and planned posts, derived from the posting attempt log.

Rows with the same ``run_id`` and ``seq`` are duplicates and count once. An attempt with an unknown
outcome is treated as a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.dates import format_duration, seconds_between
from roomsift.functions.urls import SOCIAL_SITE, group_url
from roomsift.operators.groups import (
    SkewAwareWindow,
    first_per_key,
    running_row_number,
    running_sum,
)

POST_KEY = ("campaign_id", "room", "group_url")

# This many consecutive failures at the end of a run suggest that a group's pending-post limit was reached.
RATE_LIMIT_STREAK = 3


def summarize_attempts(distinct_attempts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the attempt count (``attempts``) and the latest attempt (``last``) for each key."""
    return distinct_attempts.groupBy(*keys).agg(
        *alias_columns(
            attempts="count(*)",
            last="max(struct(attempted_at, run_id, seq, success IS TRUE AS success))",
        )
    )


def target_outcomes(
    campaigns: DataFrame, attempts: DataFrame, site: str = SOCIAL_SITE
) -> DataFrame:
    """Report whether the latest attempt succeeded for each campaign and target group; false if never attempted."""
    target_key = ["campaign_id", "group_url"]
    targets = campaigns.selectExpr(
        "campaign_id", "explode(array_distinct(array_compact(group_ids))) AS group_id"
    ).select("campaign_id", group_url("group_id", site).alias("group_url"))
    attempt_stats = summarize_attempts(attempts.drop("room").distinct(), target_key)
    return targets.join(attempt_stats, target_key, "left").selectExpr(
        *target_key,
        "last.success IS TRUE AS success",
        "nvl(attempts, 0) AS attempts",
        "last.attempted_at AS last_attempted_at",
    )


def compute_run_durations(attempts: DataFrame) -> DataFrame:
    """Compute the time between the first and last attempt of each posting run."""
    return (
        attempts.groupBy("run_id")
        .agg(
            *alias_columns(
                attempts="count(DISTINCT seq)",
                started_at="min(attempted_at)",
                ended_at="max(attempted_at)",
            )
        )
        .withColumn("seconds", seconds_between(F.col("started_at"), F.col("ended_at")))
        .withColumn("duration", format_duration(F.col("seconds")))
    )


def group_health(
    attempts: DataFrame, rate_limit_streak: int = RATE_LIMIT_STREAK
) -> DataFrame:
    """Compute the success rate and failure streak metrics for each group.

    A streak is the consecutive failures within a run and group that share a running success count.
    """
    group_run_key = ["group_url", "run_id"]
    run_window = SkewAwareWindow.measure(attempts, group_run_key)
    outcomes = attempts.selectExpr(
        *group_run_key, "seq", "attempted_at", "success IS TRUE AS success"
    )
    numbered = run_window.scan(
        run_window.gather(outcomes).distinct(),
        ["seq"],
        streak_no=running_sum(F.col("success")),
    )
    streaks = numbered.groupBy(*group_run_key, "streak_no").agg(
        *alias_columns(
            failures="count_if(NOT success)",
            success_at="max(attempted_at) FILTER (WHERE success)",
        )
    )
    run_stats = streaks.groupBy(*group_run_key).agg(
        *alias_columns(
            successes="max(streak_no)",
            failures="sum(failures)",
            longest="max(failures)",
            closing="max_by(failures, streak_no)",
            success_at="max(success_at)",
        )
    )
    group_stats = run_stats.groupBy("group_url").agg(
        *alias_columns(
            attempts="sum(successes + failures)",
            successes="sum(successes)",
            longest_failure_streak="max(longest)",
            limited_runs=f"count_if(closing >= {rate_limit_streak})",
            last_success_at="max(success_at)",
        )
    )
    campaign_counts = attempts.groupBy("group_url").agg(
        F.expr("count(DISTINCT campaign_id) AS campaign_count")
    )
    return group_stats.join(campaign_counts, "group_url").selectExpr(
        "group_url",
        "attempts",
        "successes",
        "successes / attempts AS success_rate",
        "campaign_count",
        "longest_failure_streak",
        "limited_runs",
        "last_success_at",
    )


def undelivered_posts(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return planned posts with no successful attempt, renumbered per campaign in ``queue_no``.

    Posts are deduplicated, so a group listed twice in a campaign gets each room once.
    """
    sendable = plan.filter("error IS NULL")
    attempt_stats = (
        attempts.distinct()
        .groupBy(*POST_KEY)
        .agg(
            *alias_columns(
                attempts="count(*)",
                delivered="bool_or(success)",
                last_attempted_at="max(attempted_at)",
            )
        )
    )
    pending = (
        first_per_key(sendable, POST_KEY, ["post_no"])
        .join(attempt_stats, list(POST_KEY), "left")
        .filter("delivered IS NOT TRUE")
    )
    queue = SkewAwareWindow.measure(sendable, ["campaign_id"]).scan(
        pending, ["post_no"], queue_no=running_row_number()
    )
    return queue.selectExpr(
        "campaign_id",
        "post_no",
        "queue_no",
        "room",
        "group_url",
        "body",
        "images",
        "nvl(attempts, 0) AS attempts",
        "last_attempted_at",
    )
