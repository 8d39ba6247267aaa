"""DuckDB SQL reference queries for the triage jobs."""

from roomsift.plans.rules_sql import (
    FEED_OVERRIDES,
    SAVED_OFFERS_SQL,
    SINGLE_OVERRIDE,
    status,
)

POST = "date, author, shared_author, content, post_link, post_id"


def build_labels_sql(overrides: tuple[str, ...] = FEED_OVERRIDES) -> str:
    """Build the SQL expressions for a post's ``segment`` and ``status`` columns."""
    return f"""CASE WHEN length(content) > 150 THEN 'renter' ELSE 'seeker' END AS segment,
               CASE WHEN length(content) > 150 THEN {status("content", overrides)} END AS status"""


TRIAGED_POSTS_SQL = (
    f"SELECT *, {build_labels_sql()} FROM saved_posts WHERE post_link IS NOT NULL"
)

POST_TRIAGE_SQL = (
    f"SELECT row_id, run_id, {POST}, segment, status FROM ({TRIAGED_POSTS_SQL})"
)

CSV_RECORDS_SQL = r"""
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(csv_text || chr(10), '(?:"[^"]*")*[^,\n]*[,\n]') AS found
          FROM post_csv_files)
),
fields AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)\z', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM tokens
),
records AS (
    SELECT file_id, line,
           list(nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
                ORDER BY place) AS f
    FROM fields
    GROUP BY file_id, line
    HAVING count(*) > 1 OR min(field) <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line) > 1
),
checked AS (
    SELECT file_id, CASE WHEN len(f) = 7 AND regexp_full_match(f[1], '[0-9]{1,18}') THEN f END AS f
    FROM records
)
SELECT file_id, f[1]::BIGINT AS row_index, f IS NOT NULL AS valid, f[2] AS date, f[3] AS author,
       f[4] AS shared_author, f[5] AS content, f[6] AS post_link, f[7] AS post_id
FROM checked
"""

CSV_POST_TRIAGE_SQL = f"""
SELECT file_id, row_index, {POST}, {build_labels_sql(SINGLE_OVERRIDE)}
FROM ({CSV_RECORDS_SQL})
WHERE post_link IS NOT NULL
"""

TRIAGE_COUNTS_SQL = """
SELECT run_id,
       count(*) AS total,
       count(*) - count(post_link) AS null_links,
       count(post_link) AS remaining,
       count(post_link) FILTER (content IS NULL OR length(content) <= 150) AS seekers,
       count(post_link) FILTER (length(content) > 150) AS renters,
       count(post_link) FILTER (content IS NULL) AS null_content
FROM saved_posts
GROUP BY run_id
"""

OFFER_STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS posts, count(DISTINCT post_link) AS links,
       count(DISTINCT author) AS authors, count(*) / sum(count(*)) OVER () AS share
FROM ({TRIAGED_POSTS_SQL})
WHERE segment = 'renter'
GROUP BY status
"""

BROKER_AUTHOR_COUNTS_SQL = f"""
SELECT author, count(*) AS count
FROM ({TRIAGED_POSTS_SQL})
WHERE status = 'agent' AND author IS NOT NULL
GROUP BY author
ORDER BY count DESC, author
"""

GROUP_DAILY_DEMAND_SQL = f"""
WITH firsts AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   THEN try_strptime(date, '%d/%m/%Y')::DATE END AS written
    FROM ({TRIAGED_POSTS_SQL})
    WHERE post_link <> ''
    QUALIFY row_number() OVER (PARTITION BY group_id, post_link ORDER BY saved_at, row_id) = 1
),
days AS (
    SELECT group_id,
           CASE WHEN written <= saved_at::DATE THEN written ELSE saved_at::DATE END AS post_day,
           count(*) FILTER (segment = 'seeker') AS seekers,
           count(*) FILTER (segment = 'renter') AS offers,
           count(*) FILTER (status = 'owner') AS owner_offers
    FROM firsts
    GROUP BY ALL
)
SELECT *, (sum(seekers) OVER week)::BIGINT AS seekers_7d, (sum(offers) OVER week)::BIGINT AS offers_7d,
       seekers_7d / nullif(offers_7d, 0) AS demand_ratio
FROM days
WINDOW week AS (PARTITION BY group_id ORDER BY post_day RANGE INTERVAL 6 DAYS PRECEDING)
"""

CROSS_GROUP_REPOSTS_SQL = f"""
SELECT first(row_id ORDER BY saved_at, row_id) AS first_row_id,
       content,
       first(author ORDER BY saved_at, row_id) AS first_author,
       count(DISTINCT group_id) AS group_count,
       count(DISTINCT post_link) AS link_count,
       count(DISTINCT author) AS author_count,
       min(saved_at) AS first_saved_at,
       max(saved_at) AS last_saved_at
FROM ({SAVED_OFFERS_SQL})
WHERE post_link <> ''
GROUP BY content
HAVING group_count >= 2
"""
