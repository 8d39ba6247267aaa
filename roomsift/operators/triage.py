"""Post triage: classify posts as seeker posts or offers, and offers as from owners or brokers.

Short posts are assumed to be from room seekers. Long posts are offers, and their authors "renters".
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, with_columns_evaluated_once
from roomsift.functions.dates import parse_date
from roomsift.functions.rules import FEED_OVERRIDES, Rules
from roomsift.functions.text import digest, first_matching_tier, normalize_phrase
from roomsift.operators.groups import first_per_key
from roomsift.settings import SEEKER_MAX_LENGTH

SAVED_ORDER = ("saved_at", "row_id")
REVIEW_LABELS = ("owner", "agent", "seeker")
RULE_LABELS = ("seeker", "owner", "agent", "not sure")

IS_OFFER = f"nvl(length(content) > {SEEKER_MAX_LENGTH}, false)"


def filter_linked_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null link. Unlike the feed filter, triage accepts empty links."""
    return posts.filter("post_link IS NOT NULL")


def filter_offers(posts: DataFrame) -> DataFrame:
    """Return the linked posts that offer a room."""
    return filter_linked_posts(posts).filter(IS_OFFER)


def filter_seekers(posts: DataFrame) -> DataFrame:
    """Return the linked posts from room seekers: those with short or null content."""
    return filter_linked_posts(posts).filter(f"NOT {IS_OFFER}")


def segment() -> Column:
    """Return a post's segment: "renter" or "seeker"."""
    return F.expr(f"if({IS_OFFER}, 'renter', 'seeker')")


def status(rules: Rules, overrides: Collection[str] = FEED_OVERRIDES) -> Column:
    """Return an offer's status ("owner", "agent" or "not sure"), or null for a seeker post."""
    return F.when(F.expr(IS_OFFER), rules.offer_status("content", overrides))


def is_owner_offer(rules: Rules) -> Column:
    """Return a boolean column that is true for offers classified as "owner"."""
    return F.expr(IS_OFFER) & (rules.offer_status("content") == "owner")


def triage(
    posts: DataFrame, rules: Rules, overrides: Collection[str] = FEED_OVERRIDES
) -> DataFrame:
    """Return the linked posts with ``segment`` and ``status`` added. Requires no shuffle."""
    return filter_linked_posts(posts).withColumns(
        {"segment": segment(), "status": status(rules, overrides)}
    )


def agent_authors(
    labelled_posts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count broker offers per author, in descending order, to identify blocklist candidates."""
    return (
        labelled_posts.filter("status = 'agent' AND author IS NOT NULL")
        .groupBy(*group_cols, "author")
        .count()
        .orderBy(*group_cols, F.desc("count"), "author")
    )


def audit_posts(posts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count posts with a null link, and break the rest down into seekers and renters."""
    flags = posts.selectExpr(
        *group_cols,
        "post_link IS NOT NULL AS linked",
        f"{IS_OFFER} AS offer",
        "content IS NULL AS no_text",
    )
    return flags.groupBy(*group_cols).agg(
        *alias_columns(
            total="count(*)",
            null_links="count_if(NOT linked)",
            remaining="count_if(linked)",
            seekers="count_if(linked AND NOT offer)",
            renters="count_if(linked AND offer)",
            null_content="count_if(linked AND no_text)",
        )
    )


def status_summary(posts: DataFrame, rules: Rules) -> DataFrame:
    """Count offers, distinct links and distinct authors per status, with its share of all offers."""
    counts = (
        filter_offers(posts)
        .groupBy(rules.offer_status("content").alias("status"))
        .agg(
            *alias_columns(
                posts="count(*)",
                links="count(DISTINCT post_link)",
                authors="count(DISTINCT author)",
            )
        )
    )
    return (
        counts.selectExpr("collect_list(struct(*)) AS statuses", "sum(posts) AS total")
        .selectExpr("inline(statuses)", "total")
        .selectExpr("* EXCEPT (total)", "posts / total AS share")
    )


def override_changes(
    posts: DataFrame,
    rules: Rules,
    old_overrides: Collection[str],
    new_overrides: Collection[str],
) -> DataFrame:
    """Return the offers whose status differs between two override lists.

    Only offers with a phrase in the lists' symmetric difference can change, so only those are labelled.
    """
    changed_phrases = {phrase.lower() for phrase in old_overrides} ^ {
        phrase.lower() for phrase in new_overrides
    }
    is_candidate = first_matching_tier(
        normalize_phrase("content"), [("hit", sorted(changed_phrases))]
    ).isNotNull()
    labelled_offers = with_columns_evaluated_once(
        filter_offers(posts).filter(is_candidate),
        status_before=rules.offer_status("content", old_overrides),
        status_after=rules.offer_status("content", new_overrides),
    )
    return labelled_offers.filter("status_before != status_after")


def confusion_matrix(posts: DataFrame, rules: Rules) -> DataFrame:
    """Count reviewed posts by review label and rule label, including pairs with no posts."""
    reviewed_posts = filter_linked_posts(posts).filter(
        F.col("review_label").isin(*REVIEW_LABELS)
    )
    rule_label = F.coalesce(status(rules), F.lit("seeker"))
    counts = reviewed_posts.groupBy(
        "review_label", rule_label.alias("rule_label")
    ).count()
    cell_exprs = [
        f"""struct(
            '{actual}' AS review_label,
            '{predicted}' AS rule_label,
            nvl(sum(count) FILTER (WHERE review_label = '{actual}' AND rule_label = '{predicted}'), 0) AS posts,
            sum(count) FILTER (WHERE review_label = '{actual}') AS review_total,
            sum(count) FILTER (WHERE rule_label = '{predicted}') AS rule_total)"""
        for actual in REVIEW_LABELS
        for predicted in RULE_LABELS
    ]
    matrix = counts.selectExpr(f"array({', '.join(cell_exprs)}) AS cells").selectExpr(
        "inline(cells)"
    )
    return matrix.selectExpr(
        "review_label",
        "rule_label",
        "posts",
        "posts / review_total AS share_of_review",
        "posts / rule_total AS share_of_rule",
    )


def daily_demand(posts: DataFrame, rules: Rules) -> DataFrame:
    """Count seekers and offers per group and day, with rolling seven-day sums.

    Posts are deduplicated per group and counted on their post date, falling back to the date first
    saved if that is invalid. The window runs over one row per day, regardless of a group's volume.
    """
    labelled_posts = triage(posts.filter("post_link != ''"), rules).select(
        "group_id",
        "post_link",
        *SAVED_ORDER,
        "status",
        F.least(parse_date("date"), F.to_date("saved_at")).alias("post_day"),
    )
    daily_counts = (
        first_per_key(labelled_posts, ["group_id", "post_link"], SAVED_ORDER)
        .groupBy("group_id", "post_day")
        .agg(
            *alias_columns(
                seekers="count_if(status IS NULL)",
                offers="count(status)",
                owner_offers="count_if(status = 'owner')",
            )
        )
    )
    window_7d = (
        Window.partitionBy("group_id")
        .orderBy(F.unix_date("post_day"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "seekers_7d": F.sum("seekers").over(window_7d),
            "offers_7d": F.sum("offers").over(window_7d),
        }
    ).withColumn("demand_ratio", F.try_divide("seekers_7d", "offers_7d"))


def mass_posted_offers(posts: DataFrame, min_groups: int = 2) -> DataFrame:
    """Return the offer texts that were posted verbatim to at least ``min_groups`` groups.

    Rows are grouped by content hash, and the text is joined back only for the first row of each result.
    """
    offers = filter_offers(posts).filter("post_link != ''")
    content_stats = (
        offers.groupBy(digest("content").alias("digest"))
        .agg(
            *alias_columns(
                first="min(struct(saved_at, row_id))",
                group_count="count(DISTINCT group_id)",
                link_count="count(DISTINCT post_link)",
                author_count="count(DISTINCT author)",
                last_saved_at="max(saved_at)",
            )
        )
        .filter(f"group_count >= {min_groups}")
        .withColumn("row_id", F.col("first.row_id"))
    )
    return offers.join(content_stats, "row_id").selectExpr(
        "row_id AS first_row_id",
        "content",
        "author AS first_author",
        "group_count",
        "link_count",
        "author_count",
        "saved_at AS first_saved_at",
        "last_saved_at",
    )
