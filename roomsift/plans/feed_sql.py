"""DuckDB SQL equivalents of the feed jobs."""

from roomsift.functions.dates import THAI_MONTHS
from roomsift.plans.rules_sql import BLOCKED, listed_by, status
from roomsift.plans.triage_sql import POST

SIGHTING_KEY = "run_id, group_id, seq"

_SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_WORD_PATTERN = r"([^\t-\r\x{85}\p{Z}]+)"

DATED_SIGHTINGS_SQL = f"""
WITH labelled AS (
    SELECT DISTINCT *, fetched_at::DATE AS today,
           translate(coalesce(date_label, ''), '๐๑๒๓๔๕๖๗๘๙', '0123456789') AS label
    FROM feed_sightings
),
matched AS (
    SELECT *,
           regexp_extract(label, '([0-9]+){_SPACE_PATTERN}{_WORD_PATTERN}{_SPACE_PATTERN}([0-9]{{4}})', ['d', 'm', 'y']) AS long,
           regexp_extract(label, '([0-9]+){_SPACE_PATTERN}{_WORD_PATTERN}()', ['d', 'm', 'y']) AS short,
           CASE WHEN long['d'] <> '' THEN long ELSE short END AS parts,
           list_position({list(THAI_MONTHS)}, parts['m']) AS month,
           regexp_extract(label, '([0-9]+)วัน', 1) AS days_ago
    FROM labelled
)
SELECT * EXCLUDE (today, label, long, short, parts, month, days_ago),
       CASE WHEN month > 0 THEN printf('%02d/%02d/%d', nullif(parts.d, '')::BIGINT, month,
                                       coalesce(nullif(parts.y, '')::BIGINT, year(today)))
            WHEN parts.d = '' AND days_ago <> ''
                THEN strftime(today - nullif(days_ago, '')::INTEGER, '%d/%m/%Y')
            ELSE strftime(today, '%d/%m/%Y') END AS date,
       try_strptime(date, '%d/%m/%Y')::DATE AS post_date
FROM matched
"""


def stale(days_limit: int | str = 5) -> str:
    """Build a SQL predicate that checks whether a dated sighting is stale."""
    return f"coalesce(post_date::TIMESTAMP < fetched_at - to_days({days_limit}), false)"


def build_sighting_outcomes_sql(
    post_cap: int = 100, days_limit: int = 5, stale_tolerance: int = 5
) -> str:
    """Build a query that assigns an ``outcome`` to each distinct sighting using per-feed window functions."""
    return f"""
    WITH flagged AS (SELECT *, {BLOCKED} AS blocked FROM ({DATED_SIGHTINGS_SQL})),
    counted AS (
        SELECT *,
               count(*) FILTER (error IS NULL AND NOT blocked AND {stale(days_limit)})
                   OVER (PARTITION BY run_id, group_id ORDER BY seq) AS stale_count,
               min(seq) FILTER (error IS NULL AND NOT blocked AND post_link <> '')
                   OVER (PARTITION BY run_id, group_id, post_link) AS first_seq
        FROM flagged
    ),
    uncapped AS (
        SELECT *, CASE WHEN stale_count >= {stale_tolerance} THEN 'cut_off'
                       WHEN error IS NOT NULL THEN 'failed'
                       WHEN blocked THEN 'blocked'
                       WHEN coalesce(post_link, '') = '' THEN 'no_link'
                       WHEN first_seq < seq THEN 'duplicate'
                       ELSE 'accepted' END AS verdict
        FROM counted
    )
    SELECT *,
           1 + count(*) FILTER (verdict = 'accepted') OVER (
               PARTITION BY run_id, group_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS accepted_no,
           CASE WHEN accepted_no > {post_cap} THEN 'over_cap' ELSE verdict END AS outcome
    FROM uncapped
    """


POST_DATES_SQL = f"SELECT {SIGHTING_KEY}, date, post_date, {stale()} AS stale FROM ({DATED_SIGHTINGS_SQL})"

BLOCK_REASONS_SQL = f"""
SELECT {SIGHTING_KEY},
       coalesce(sharer_test, author_test) IS NOT NULL AS blocked,
       CASE WHEN sharer_test IS NOT NULL THEN 'shared_author'
            WHEN author_test IS NOT NULL THEN 'author' END AS blocked_field,
       coalesce(sharer_test, author_test) AS blocked_by
FROM (SELECT DISTINCT {SIGHTING_KEY}, {listed_by("shared_author")} AS sharer_test,
                      {listed_by("author")} AS author_test
      FROM feed_sightings)
"""

ACCEPTED_POSTS_SQL = f"""
SELECT {SIGHTING_KEY}, accepted_no, {POST} FROM ({build_sighting_outcomes_sql()}) WHERE outcome = 'accepted'
"""

GATE_OUTCOMES_SQL = f"""
SELECT {SIGHTING_KEY}, outcome, stale_count,
       CASE WHEN outcome = 'duplicate' THEN first_seq END AS duplicate_of
FROM ({build_sighting_outcomes_sql()})
"""

FEED_FUNNEL_SQL = f"""
WITH targets AS (
    SELECT run_id, unnest(targets) AS group_id FROM crawl_runs WHERE job = 'feed' AND stored_as = 'fields'
),
feeds AS (FROM targets WHERE group_id IS NOT NULL UNION SELECT run_id, group_id FROM feed_sightings)
SELECT run_id, group_id,
       count(outcome) AS sightings,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'blocked') AS blocked,
       count(*) FILTER (outcome = 'no_link') AS no_link,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'cut_off') AS cut_off,
       count(*) FILTER (outcome = 'over_cap') AS over_cap,
       CASE WHEN sightings = 0 THEN 'not_visited' WHEN accepted = 100 THEN 'post_cap'
            WHEN cut_off > 0 THEN 'stale' ELSE 'end_of_feed' END AS end_reason
FROM feeds LEFT JOIN ({GATE_OUTCOMES_SQL}) USING (run_id, group_id)
GROUP BY run_id, group_id
"""

GATE_SETTING_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {days}::BIGINT AS days_limit, {tolerance}::BIGINT AS stale_tolerance,
           count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome = 'accepted' AND length(content) > 150 AND status = 'owner')
               AS owner_offers,
           count(*) FILTER (outcome = 'accepted' AND accepted_no = 100) AS capped_feeds,
           count(DISTINCT (run_id, group_id)) FILTER (outcome = 'cut_off') AS stale_feeds
    FROM (SELECT *, {status("content")} AS status FROM ({build_sighting_outcomes_sql(100, days, tolerance)}))
    """ for days in (1, 3, 5, 7) for tolerance in (1, 5, 10))
