"""DuckDB SQL equivalents of the contact and lead jobs."""

from roomsift.plans.portal_sql import (
    LISTING_NUMBERS_SQL,
    LISTING_PAGES_SQL,
    OWNER_LISTINGS_SQL,
    build_latest_fetch_sql,
)
from roomsift.plans.rules_sql import BLOCKED, listed_by
from roomsift.plans.triage_sql import TRIAGED_POSTS_SQL

# DuckDB regexes do not support lookarounds, so each digit sequence is first wrapped in angle brackets.
AD_CONTACTS_SQL = r"""
WITH ads AS (
    SELECT 'feed' AS source, row_id AS record_id, coalesce(shared_author, author) AS poster, content
    FROM saved_posts
    UNION ALL
    SELECT 'portal', fetch_id, owner, content FROM listing_details
)
SELECT source, record_id, 'phone' AS kind,
       regexp_replace(unnest(regexp_extract_all(
           regexp_replace(content, '[0-9]+', '<\0>', 'g'),
           '<0[0-9]{2}(>[- ]<)?[0-9]{3}(>[- ]<)?[0-9]{4}>')), '[^0-9]', '', 'g') AS value,
       poster
FROM ads
UNION
SELECT source, record_id, 'line_id',
       lower(unnest(regexp_extract_all(
           regexp_replace(lower(content), '(^|[^a-z])line', '\1LINE', 'g'),
           'LINE(?: id)? *: *(@?[a-zA-Z0-9._-]+)', 1))),
       poster
FROM ads
"""

CONTACT_RINGS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT poster, min(poster) OVER (PARTITION BY kind, value) AS partner
    FROM ({AD_CONTACTS_SQL})
    WHERE poster NOT IN ('', 'Unknown')
),
links AS (SELECT poster, partner FROM uses UNION SELECT partner, poster FROM uses),
reached AS (
    SELECT poster, poster AS origin FROM links GROUP BY poster HAVING poster <= min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (poster)
),
members AS (SELECT poster, min(origin) AS ring FROM reached GROUP BY poster)
SELECT poster, ring, count(*) OVER same_ring AS ring_size,
       count(name_test) OVER same_ring AS listed_members
FROM (SELECT *, {listed_by("poster")} AS name_test FROM members)
WINDOW same_ring AS (PARTITION BY ring)
QUALIFY ring_size >= 2
"""

BLOCKLIST_CANDIDATES_SQL = f"""
WITH authors AS (
    SELECT author AS name,
           count(DISTINCT post_link) FILTER (status = 'agent') AS as_agent,
           count(DISTINCT post_link) FILTER (status = 'owner') AS as_owner
    FROM ({TRIAGED_POSTS_SQL})
    GROUP BY author
),
suspects AS (
    SELECT owner AS name, count(DISTINCT run_id) AS runs
    FROM ({OWNER_LISTINGS_SQL})
    WHERE owner_class = 'expected_agent'
    GROUP BY owner
)
SELECT name, coalesce(as_agent, 0) AS agent_offers, coalesce(as_owner, 0) AS owner_offers,
       coalesce(runs, 0) AS suspected_runs
FROM (FROM authors FULL JOIN suspects USING (name))
WHERE (as_agent > 0 OR runs > 0) AND name NOT IN ('', 'Unknown') AND {listed_by("name")} IS NULL
"""

PORTAL_LEADS_SQL = f"""
WITH kept AS (
    SELECT o.url, o.owner, o.condo_name, owner_class, fetched_at, fetch_id
    FROM ({OWNER_LISTINGS_SQL}) o JOIN ({LISTING_PAGES_SQL}) USING (run_id, url)
)
SELECT 'portal' AS source, url, owner AS poster, fetched_at AS seen_at, condo_name, price_value,
       fetch_id AS record_id
FROM ({build_latest_fetch_sql("kept", "url")}) JOIN ({LISTING_NUMBERS_SQL}) USING (fetch_id, url)
WHERE owner_class = 'owner'
"""

OWNER_LEADS_SQL = f"""
WITH latest_posts AS (
    FROM ({TRIAGED_POSTS_SQL})
    WHERE post_link <> ''
    QUALIFY row_number() OVER (PARTITION BY post_link ORDER BY saved_at DESC, row_id DESC) = 1
),
leads AS (
    FROM ({PORTAL_LEADS_SQL})
    UNION ALL
    SELECT 'feed', post_link, coalesce(shared_author, author), saved_at, NULL, NULL, row_id
    FROM latest_posts
    WHERE status = 'owner' AND NOT {BLOCKED}
)
SELECT source, url, leads.poster, seen_at, condo_name, price_value,
       coalesce(list(value ORDER BY value) FILTER (kind = 'phone'), []) AS phones,
       coalesce(list(value ORDER BY value) FILTER (kind = 'line_id'), []) AS line_ids
FROM leads LEFT JOIN ({AD_CONTACTS_SQL}) USING (source, record_id)
GROUP BY ALL
"""

SEEKER_MATCHES_SQL = f"""
WITH wishes AS (
    SELECT row_id, lower(content) AS text,
           replace(regexp_extract(lower(content), '(?:budget|งบ) *([0-9][0-9,]*)', 1), ',', '') AS digits,
           CASE WHEN length(digits) BETWEEN 1 AND 12 THEN digits::BIGINT END AS budget
    FROM saved_posts
    WHERE post_link IS NOT NULL AND length(content) <= 150
),
rooms AS MATERIALIZED (FROM ({PORTAL_LEADS_SQL}) WHERE condo_name <> '' AND price_value > 0)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY price_value, url) AS position,
       url, condo_name, price_value, budget
FROM wishes JOIN rooms ON contains(text, lower(condo_name)) AND (budget IS NULL OR budget >= price_value)
QUALIFY position <= 3
"""
