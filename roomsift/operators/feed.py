"""The feed gate: filter a collector's raw sightings down to the accepted posts.

A feed is one run's sightings in one group, ordered by ``seq``. The order of the rules matters.
Blocked and failed sightings are ignored. Every remaining stale sighting counts towards the feed's
cutoff, including repeated links. Only then are links deduplicated and the post cap applied.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, with_columns_evaluated_once
from roomsift.functions.dates import (
    format_date,
    is_stale,
    parse_date_label,
    month_number,
)
from roomsift.functions.rules import Rules
from roomsift.operators.groups import (
    SkewAwareWindow,
    first_per_key,
    top_per_key,
    running_sum,
)
from roomsift.settings import GateLimits
from roomsift.sources.scratch import materialize
from roomsift.sources.tables import POST_COLUMNS

FEED_KEY = ("run_id", "group_id")
SIGHTING_KEY = (*FEED_KEY, "seq")
ACCEPTED_COLUMNS = (*SIGHTING_KEY, "accepted_no", *POST_COLUMNS)
OUTCOMES = (
    "failed",
    "blocked",
    "no_link",
    "duplicate",
    "accepted",
    "cut_off",
    "over_cap",
)

HAS_LINK = "post_link != ''"


def with_dates(sightings: DataFrame) -> DataFrame:
    """Parse ``date_label`` into date columns, falling back to the fetch date for unparseable labels.

    ``date`` is an unvalidated dd/MM/yyyy string. ``post_date`` is that date, or null if it is invalid.
    """
    fetch_date = F.to_date("fetched_at")
    month = month_number(F.expr("_label[1]"))
    dd = F.expr("regexp_extract(concat('0', _label[0]), '0*([0-9]{2,})')")
    mm = F.lpad(month.cast("string"), 2, "0")
    yyyy = F.expr("if(_label[2] = '', string(year(date(fetched_at))), _label[2])")
    absolute_date = F.when(
        yyyy != "0000", F.concat_ws("-", yyyy, mm, dd).try_cast("date")
    )
    days_ago = F.expr("try_cast(concat('0', _label[3]) AS int)")
    relative_date = F.when(
        days_ago <= F.datediff(fetch_date, F.expr("DATE '0001-01-01'")),
        fetch_date - days_ago,
    )
    date_cols = {
        "date": F.when(month > 0, F.concat_ws("/", dd, mm, yyyy)).otherwise(
            format_date(relative_date)
        ),
        "post_date": F.when(month > 0, absolute_date).otherwise(relative_date),
    }
    return (
        with_columns_evaluated_once(sightings, _label=parse_date_label("date_label"))
        .withColumns(date_cols)
        .drop("_label")
    )


def normalize_day_labels(sightings: DataFrame) -> DataFrame:
    """Remove the space in labels such as "3 วัน" so they parse as three days ago instead of the fetch date."""
    return sightings.withColumn(
        "date_label", F.regexp_replace("date_label", r"(?U)(\d)\s+วัน", "$1วัน")
    )


def is_older_than(days: Column | int) -> Column:
    """Return whether a sighting's post was more than ``days`` days old when it was fetched."""
    return is_stale(F.col("post_date"), F.col("fetched_at"), days)


def with_stale_flag(sightings: DataFrame, days_limit: int) -> DataFrame:
    """Add ``date``, ``post_date`` and ``stale``."""
    return with_dates(sightings).withColumn("stale", is_older_than(days_limit))


def with_block_reason(posts: DataFrame, rules: Rules) -> DataFrame:
    """Add ``blocked``, the first blocklisted field (``blocked_field``) and the matching rule (``blocked_by``)."""
    with_matches = posts.withColumns(
        {
            "_sharer": rules.listed_by("shared_author"),
            "_author": rules.listed_by("author"),
        }
    )
    return with_matches.selectExpr(
        "* EXCEPT (_sharer, _author)",
        "coalesce(_sharer, _author) IS NOT NULL AS blocked",
        """CASE WHEN _sharer IS NOT NULL THEN 'shared_author'
                WHEN _author IS NOT NULL THEN 'author' END AS blocked_field""",
        "coalesce(_sharer, _author) AS blocked_by",
    )


def filter_valid_sightings(sightings: DataFrame, rules: Rules) -> DataFrame:
    """Drop sightings that have a read error or come from a known broker."""
    return sightings.filter(F.isnull("error") & ~rules.blocks_post())


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Keep the first sighting of each non-empty link per feed, comparing links exactly."""
    return first_per_key(sightings.filter(HAS_LINK), [*FEED_KEY, "post_link"], ["seq"])


def cap_posts(posts: DataFrame, post_cap: int) -> DataFrame:
    """Keep the first ``post_cap`` posts per feed, numbered in ``accepted_no``."""
    return top_per_key(posts, FEED_KEY, ["seq"], post_cap, "accepted_no")


def rank_stale_sightings(flagged: DataFrame, limits: GateLimits) -> DataFrame:
    """Rank each feed's distinct ``stale`` sightings in ``stale_no``, up to and including the cutoff."""
    stale = flagged.filter("stale").select(*SIGHTING_KEY).distinct()
    return top_per_key(stale, FEED_KEY, ["seq"], limits.ending_stale, "stale_no")


def stale_cutoffs(ranked_stale: DataFrame, limits: GateLimits) -> DataFrame:
    """Return the ``cutoff_seq`` of each feed that reaches the stale sighting limit."""
    return ranked_stale.filter(f"stale_no = {limits.ending_stale}").selectExpr(
        *FEED_KEY, "seq AS cutoff_seq"
    )


def posts_before_cutoff(
    screened: DataFrame, ranked_stale: DataFrame, limits: GateLimits
) -> DataFrame:
    """Return each feed's deduplicated posts that precede its stale cutoff, up to the post cap."""
    posts = cap_posts(deduplicate_sightings(screened), limits.post_cap)
    return posts.join(
        stale_cutoffs(ranked_stale, limits), list(FEED_KEY), "left"
    ).filter("cutoff_seq IS NULL OR seq < cutoff_seq")


def select_accepted_posts(
    sightings: DataFrame, rules: Rules, limits: GateLimits = GateLimits()
) -> DataFrame:
    """Return the accepted posts of every feed.

    Reading, filtering and date parsing happen once, and all steps share one shuffle by feed. Only a
    feed too large for one task needs extra passes, and its post text is still shuffled only once.
    """

    def apply_gate(df: DataFrame, feeds: SkewAwareWindow) -> DataFrame:
        accept_posts = _accept_with_top_n if feeds.split else _accept_in_one_shuffle
        return accept_posts(filter_valid_sightings(df, rules), limits).select(
            *ACCEPTED_COLUMNS
        )

    return SkewAwareWindow.measure(sightings, FEED_KEY).apart(sightings, apply_gate)


def _accept_in_one_shuffle(screened: DataFrame, limits: GateLimits) -> DataFrame:
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("seq")
    distinct = screened.withColumn("previous", F.lag("seq").over(feed_window)).filter(
        "NOT (previous <=> seq)"
    )
    with_counts = with_stale_flag(distinct, limits.days_limit).withColumn(
        "stales", F.count_if("stale").over(feed_window)
    )
    unique_posts = deduplicate_sightings(
        with_counts.filter(f"stales < {limits.ending_stale}")
    )
    numbered = unique_posts.withColumn(
        "accepted_no", F.row_number().over(feed_window).cast("long")
    )
    return numbered.filter(f"accepted_no <= {limits.post_cap}")


def _accept_with_top_n(screened: DataFrame, limits: GateLimits) -> DataFrame:
    """Apply the gate to a narrow projection, then join back to get the full accepted posts.

    The result depends only on a feed's first links and first stale sightings, so no sequential pass
    is needed. Both are top-N queries that each task evaluates on its own partition before the shuffle.
    """
    projected = materialize(
        with_stale_flag(screened, limits.days_limit).select(
            *SIGHTING_KEY, "post_link", "stale"
        )
    )
    accepted = posts_before_cutoff(
        projected, rank_stale_sightings(projected, limits), limits
    )
    join_keys = [*FEED_KEY, "post_link"]
    return with_dates(
        deduplicate_sightings(screened).join(
            accepted.select(*join_keys, "accepted_no"), join_keys
        )
    )


def classify_sightings(
    sightings: DataFrame, rules: Rules, limits: GateLimits = GateLimits()
) -> DataFrame:
    """Label each distinct sighting with the reason it was accepted or dropped."""
    return SkewAwareWindow.measure(sightings, FEED_KEY).apart(
        sightings, partial(_compute_outcomes, rules=rules, limits=limits)
    )


def _compute_outcomes(
    sightings: DataFrame, feeds: SkewAwareWindow, rules: Rules, limits: GateLimits
) -> DataFrame:
    skip_reason = F.when(F.isnotnull("error"), "failed").when(
        rules.blocks_post(), "blocked"
    )
    projected = (
        with_stale_flag(sightings, limits.days_limit)
        .withColumn("skipped_as", skip_reason)
        .selectExpr(
            *SIGHTING_KEY,
            "skipped_as",
            "stale AND skipped_as IS NULL AS stale",
            "if(skipped_as IS NULL, nvl(post_link, ''), '') AS link",
        )
    )
    with_first_seq = feeds.by("link").overall(
        feeds.gather(projected).distinct(), first_seq=F.min("seq")
    )
    with_first_seq = with_first_seq.withColumn(
        "first_seq", F.expr("if(link = '', NULL, first_seq)")
    ).drop("link")
    with_counts = feeds.scan(
        with_first_seq,
        ["seq"],
        stale_count=running_sum(F.col("stale")),
        link_count=running_sum(F.expr("seq <=> first_seq")),
    )
    is_at_cap = (
        f"link_count = {limits.post_cap} AND stale_count < {limits.ending_stale}"
    )
    outcome = f"""
        CASE WHEN seq > cap_seq THEN 'over_cap'
             WHEN stale_count >= {limits.ending_stale} THEN 'cut_off'
             WHEN skipped_as IS NOT NULL THEN skipped_as
             WHEN first_seq IS NULL THEN 'no_link'
             WHEN first_seq < seq THEN 'duplicate'
             ELSE 'accepted' END"""
    return (
        feeds.overall(with_counts, cap_seq=F.min(F.expr(f"if({is_at_cap}, seq, NULL)")))
        .withColumn("outcome", F.expr(outcome))
        .selectExpr(
            *SIGHTING_KEY,
            "outcome",
            "stale_count",
            "if(outcome = 'duplicate', first_seq, NULL) AS duplicate_of",
        )
    )


def feed_funnel(outcomes: DataFrame, runs: DataFrame, post_cap: int) -> DataFrame:
    """Return outcome counts and the end reason for each feed, including unvisited targets in ``runs``."""
    counts = outcomes.groupBy(*FEED_KEY).agg(
        *alias_columns(
            sightings="count(*)",
            **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES},
        )
    )
    targets = runs.selectExpr(
        "run_id", "explode(array_distinct(array_compact(targets))) AS group_id"
    )
    end_reason = f"""
        CASE WHEN sightings = 0 THEN 'not_visited'
             WHEN accepted = {post_cap} THEN 'post_cap'
             WHEN cut_off > 0 THEN 'stale'
             ELSE 'end_of_feed' END"""
    return (
        counts.join(targets, list(FEED_KEY), "full")
        .fillna(0, ["sightings", *OUTCOMES])
        .withColumn("end_reason", F.expr(end_reason))
    )
