"""Approximate aggregations over the full history. Tasks shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, append_null_row
from roomsift.functions.rules import Rules
from roomsift.operators.listings import with_numeric_columns

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Number of intermediate groups that per-task top-k sketches are merged into before the final merge.
MERGE_GROUPS = 256

_HAS_KNOWN_AUTHOR = "author != 'Unknown'"


def group_reach(sightings: DataFrame) -> DataFrame:
    """Estimate distinct authors and links per group, and overall by merging the groups' HLL sketches."""
    sketch_template = f"hll_sketch_agg(xxhash64({{}}), {HLL_BITS}) FILTER (WHERE {{}})"
    group_sketches = sightings.groupBy("group_id").agg(
        *alias_columns(
            authors=sketch_template.format("author", _HAS_KNOWN_AUTHOR),
            links=sketch_template.format("post_link", "post_link != ''"),
            fetched_at="max(fetched_at)",
        )
    )
    estimates = alias_columns(
        authors="hll_sketch_estimate(hll_union_agg(authors, true))",
        links="hll_sketch_estimate(hll_union_agg(links, true))",
        last_fetched_at="max(fetched_at)",
    )
    return (
        append_null_row(group_sketches)
        .selectExpr(
            "stack(2, 'group', group_id, 'all', '') AS (scope, group_id)",
            "* EXCEPT (group_id)",
        )
        .filter("group_id IS NOT NULL")
        .groupBy("scope", "group_id")
        .agg(*estimates)
    )


def rent_quantiles(details: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 asking rent per month and bedroom count, without deduplicating fetches."""
    parsed_details = with_numeric_columns(
        details.filter("has_detail"), "price_value", "bedrooms"
    )
    return (
        parsed_details.filter("price_value > 0 AND bedrooms IS NOT NULL")
        .groupBy(F.expr("trunc(date(fetched_at), 'month') AS fetch_month"), "bedrooms")
        .agg(
            *alias_columns(
                fetches="count(*)",
                rents=f"percentile_approx(price_value, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (rents)", "rents[0] AS p10", "rents[1] AS p50", "rents[2] AS p90"
        )
    )


def find_frequent_authors(
    sightings: DataFrame, rules: Rules, min_share: float = 0.002
) -> DataFrame:
    """Return all authors with at least ``min_share`` of the sightings, and none below half that share.

    The frequent-items sketch is sized to keep its error below ``min_share / 8`` of the total, and
    the cutoff is set halfway between the two bounds.
    """
    max_tracked = math.ceil(32 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        sightings.filter(_HAS_KNOWN_AUTHOR)
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate(author, {max_tracked})",
                rows="count(*)",
            )
        )
    )
    # Group by a constant so empty partitions emit nothing; Spark cannot serialise an empty merge buffer.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        *alias_columns(
            sketch=f"approx_top_k_combine(sketch, {max_tracked})", total="sum(rows)"
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (author, sightings)"
    )
    return (
        merged_sketch.selectExpr("total", top_k_expr)
        .filter(f"sightings >= total * {0.75 * min_share}")
        .select(
            "author", "sightings", rules.is_listed("author").alias("already_listed")
        )
    )
