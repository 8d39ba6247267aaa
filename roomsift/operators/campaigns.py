"""Build the publishing plan: each room's images and message for every target group. Nothing is sent.

Rooms and messages are paired by position in code-point order, so "100" sorts before "99".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.page_fields import SiteSelectors
from roomsift.functions.urls import SOCIAL_SITE, group_url
from roomsift.operators.groups import SkewAwareWindow, last_per_key, running_row_number
from roomsift.operators.joins import semi_join, lookup, build_pushdown_predicate
from roomsift.operators.pages import parse_pages, permalink_posts
from roomsift.operators.pagination import FETCH_ORDER
from roomsift.sources.scratch import materialize

ROOM_KEY = ("campaign_id", "room")


def room_entries(media: DataFrame) -> DataFrame:
    """Return the media entries that belong to a ``room``, with an ``is_image`` flag.

    Top-level files and hidden folders are not rooms. An image is any non-hidden file directly inside
    a room's folder.
    """
    return (
        media.withColumn("_parts", F.split("path", "/"))
        .withColumn("room", F.get("_parts", 0))
        .filter(
            "room != '' AND NOT startswith(room, '.') AND (is_dir OR size(_parts) > 1)"
        )
        .selectExpr(
            "* EXCEPT (_parts)",
            "size(_parts) = 2 AND NOT is_dir AND NOT startswith(get(_parts, 1), '.') AS is_image",
        )
    )


def rooms_with_images(media: DataFrame) -> DataFrame:
    """Return one row per room, numbered within its campaign, with its sorted image paths."""
    rooms = (
        room_entries(media)
        .groupBy(*ROOM_KEY)
        .agg(F.expr("sort_array(collect_set(path) FILTER (WHERE is_image)) AS images"))
    )
    numbered = SkewAwareWindow.measure(media, ["campaign_id"]).scan(
        rooms, ["room"], room_no=running_row_number()
    )
    return numbered.selectExpr(
        *ROOM_KEY, "room_no", "images", "bigint(size(images)) AS image_count"
    )


def numbered_messages(campaigns: DataFrame) -> DataFrame:
    """Return one row per message, with its sort position (``ordinal``) and the ``body`` to post."""
    return campaigns.selectExpr(
        "campaign_id",
        "footer",
        "posexplode(sort_array(array_compact(messages))) AS (place, message)",
    ).selectExpr(
        "campaign_id",
        "bigint(place) + 1 AS ordinal",
        "message",
        "concat(message, nvl(footer, '')) AS body",
    )


def check_pairing(campaigns: DataFrame, rooms: DataFrame) -> DataFrame:
    """Join rooms to messages by position and report in ``verdict`` whether each pair matches."""
    campaign_rooms = lookup(rooms, campaigns.select("campaign_id"), ["campaign_id"])
    return (
        campaign_rooms.withColumnRenamed("room_no", "ordinal")
        .join(numbered_messages(campaigns), ["campaign_id", "ordinal"], "full")
        .selectExpr(
            "campaign_id",
            "ordinal",
            "room",
            "message",
            """CASE WHEN message IS NULL THEN 'no_message'
                    WHEN room IS NULL THEN 'spare'
                    WHEN startswith(message, concat(room, '.')) THEN 'aligned'
                    ELSE 'shifted' END AS verdict""",
        )
    )


def with_targets(rooms: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``targets``, the group ids of each room's campaign."""
    targets = campaigns.selectExpr("campaign_id", "array_compact(group_ids) AS targets")
    return lookup(rooms, targets, ["campaign_id"])


def explode_targets(rooms: DataFrame) -> DataFrame:
    """Explode ``targets`` into one row per room and target, with ``post_no`` ordered by room, then target."""
    return rooms.selectExpr(
        "* EXCEPT (targets)",
        "(room_no - 1) * size(targets) AS _earlier",
        "posexplode(targets) AS (_place, group_id)",
    ).selectExpr("* EXCEPT (_earlier, _place)", "_earlier + _place + 1 AS post_no")


def plan_posts(
    campaigns: DataFrame, rooms: DataFrame, site: str = SOCIAL_SITE
) -> DataFrame:
    """Plan one post per room and target group, setting ``error`` for rooms without a message.

    The explode runs last, after the final shuffle has distributed the rooms evenly across partitions.
    """
    messages = numbered_messages(campaigns).selectExpr(
        "campaign_id", "ordinal AS room_no", "body"
    )
    ads = with_targets(rooms, campaigns).join(
        messages, ["campaign_id", "room_no"], "left"
    )
    return explode_targets(ads).select(
        "campaign_id",
        "post_no",
        "room",
        "group_id",
        group_url("group_id", site).alias("group_url"),
        "body",
        "images",
        F.expr("if(body IS NULL, 'no_message', NULL) AS error"),
    )


def plan_reposts(
    campaigns: DataFrame,
    pages: DataFrame,
    site: str = SOCIAL_SITE,
    selectors: SiteSelectors = SiteSelectors(),
) -> DataFrame:
    """Plan one repost per target group, with the text and images of the campaign's source post.

    The latest fetch of each source page is selected from metadata alone, so the HTML is never shuffled.
    Pages are parsed in the scan stage, and only the selected ones unless there are too many to push down.
    """
    repost_campaigns = campaigns.filter("source_url IS NOT NULL")
    permalinks = pages.filter("kind = 'permalink'")
    source_urls = repost_campaigns.selectExpr("source_url AS url")
    fetches = semi_join(permalinks.select("url", *FETCH_ORDER), source_urls, ["url"])
    latest_fetch_ids = materialize(
        last_per_key(fetches, ["url"], FETCH_ORDER).select("fetch_id")
    )
    parsed = parse_pages(
        permalinks.filter(build_pushdown_predicate(latest_fetch_ids, "fetch_id")),
        ["permalink"],
        selectors,
    )
    source_posts = permalink_posts(parsed).join(latest_fetch_ids, "fetch_id")
    return (
        lookup(
            repost_campaigns,
            source_posts.withColumnRenamed("url", "source_url"),
            ["source_url"],
            "left",
        )
        .selectExpr("*", "posexplode(array_compact(group_ids)) AS (place, group_id)")
        .select(
            "campaign_id",
            *alias_columns(
                post_no="bigint(place) + 1", group_url=group_url("group_id", site)
            ),
            "source_url",
            "content",
            "images",
            F.expr("if(fetch_id IS NULL, 'not_stored', error) AS error"),
        )
    )


def check_recorded_images(campaigns: DataFrame, media: DataFrame) -> DataFrame:
    """For each room, list which images recorded at campaign setup still exist and which are missing."""
    recorded_paths = campaigns.selectExpr(
        "campaign_id", "posexplode(image_paths) AS (place, path)"
    )
    stored_paths = media.selectExpr("campaign_id", "path", "true AS stored").distinct()
    ordered_paths_sql = "sort_array(collect_list((place, path)) FILTER (WHERE {})).path"
    return (
        lookup(
            recorded_paths.filter("path IS NOT NULL"),
            stored_paths,
            ["campaign_id", "path"],
            "left",
        )
        .groupBy("campaign_id", F.substring_index("path", "/", 1).alias("room"))
        .agg(
            *alias_columns(
                existing=ordered_paths_sql.format("stored"),
                missing=ordered_paths_sql.format("stored IS NULL"),
                text_only="count(stored) = 0",
            )
        )
    )
