"""Parameter sweep over the feed gate's limits.

A feed's first links are the same under every setting; only its cutoff changes. Each feed is therefore
aggregated once into a bounded row of links and cutoffs, and all settings are evaluated on that row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, append_null_row
from roomsift.functions.rules import Rules
from roomsift.operators.feed import (
    FEED_KEY,
    SIGHTING_KEY,
    cap_posts,
    deduplicate_sightings,
    filter_valid_sightings,
    is_older_than,
    with_dates,
)
from roomsift.operators.groups import top_per_key
from roomsift.operators.triage import is_owner_offer
from roomsift.settings import GateLimits


def sweep_limits(
    sightings: DataFrame,
    rules: Rules,
    day_limits: Sequence[int],
    tolerances: Sequence[int],
    post_cap: int,
) -> DataFrame:
    """Return one row of totals for each combination of day limit and stale tolerance."""
    day_limits, tolerances = sorted(set(day_limits)), sorted(set(tolerances))
    settings = [
        GateLimits(post_cap, days, tolerance)
        for days in day_limits
        for tolerance in tolerances
    ]
    screened = filter_valid_sightings(sightings, rules)
    feeds = _collect_first_posts(screened, rules, post_cap).join(
        _build_cutoff_map(screened, day_limits, settings[-1].ending_stale),
        list(FEED_KEY),
        "full",
    )
    grid_sql = ", ".join(
        f"{setting.days_limit}L, {setting.stale_tolerance}L, "
        f"try_element_at(cutoffs, '{setting.days_limit}/{setting.ending_stale}')"
        for setting in settings
    )
    count_before_cutoff_sql = (
        "nvl(array_size(filter({}, seq -> cutoff IS NULL OR seq < cutoff)), 0)"
    )
    totals = alias_columns(
        accepted="sum(posts)",
        owner_offers="sum(owner_posts)",
        capped_feeds=f"count_if(posts = {post_cap})",
        stale_feeds=f"count_if(posts < {post_cap} AND cutoff IS NOT NULL)",
    )
    return (
        append_null_row(feeds)
        .selectExpr(
            "*",
            f"stack({len(settings)}, {grid_sql}) AS (days_limit, stale_tolerance, cutoff)",
        )
        .withColumns(
            {
                name: F.expr(count_before_cutoff_sql.format(name))
                for name in ("posts", "owner_posts")
            }
        )
        .groupBy("days_limit", "stale_tolerance")
        .agg(*totals)
    )


def _collect_first_posts(screened: DataFrame, rules: Rules, post_cap: int) -> DataFrame:
    """Collect the ``seq`` values of each feed's first distinct links, and of the owner offers among them."""
    seq_aggs = alias_columns(
        posts="collect_list(seq)",
        owner_posts=F.collect_list(F.when(is_owner_offer(rules), F.col("seq"))),
    )
    return (
        cap_posts(deduplicate_sightings(screened), post_cap)
        .groupBy(*FEED_KEY)
        .agg(*seq_aggs)
    )


def _build_cutoff_map(
    screened: DataFrame, day_limits: list[int], max_stale_rank: int
) -> DataFrame:
    """Build a per-feed map from "days/n" to the ``seq`` of the n-th sighting older than that many days."""
    stale = (
        with_dates(screened)
        .filter(is_older_than(min(day_limits)))
        .select(*SIGHTING_KEY, "fetched_at", "post_date")
        .distinct()
        .withColumn("days", F.explode(F.lit(day_limits)))
        .filter(is_older_than(F.col("days")))
    )
    return (
        top_per_key(stale, [*FEED_KEY, "days"], ["seq"], max_stale_rank, "stale_no")
        .groupBy(*FEED_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list((concat(days, '/', stale_no), seq))) AS cutoffs"
            )
        )
    )
