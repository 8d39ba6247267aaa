"""DuckDB SQL reference queries for the individual pipeline steps."""

from roomsift.plans import feed_sql, portal_sql, publishing_sql, rules_sql, triage_sql
from roomsift.plans.feed_sql import SIGHTING_KEY
from roomsift.plans.triage_sql import POST

LINKED_POSTS_SQL = f"SELECT row_id, {POST} FROM saved_posts WHERE post_link IS NOT NULL"

POST_LENGTHS_SQL = """
SELECT row_id, length(content) AS characters,
       CASE WHEN length(content) > 150 THEN 'renter' ELSE 'seeker' END AS segment
FROM saved_posts
"""

SEEKER_POSTS_SQL = f"""
{LINKED_POSTS_SQL} AND length(content) <= 150 UNION ALL {LINKED_POSTS_SQL} AND content IS NULL
"""

OFFER_STATUSES_SQL = f"""
SELECT row_id, {rules_sql.status("content")} AS status FROM ({rules_sql.SAVED_OFFERS_SQL})
"""

NULL_COUNTS_SQL = """
SELECT field, count(*) AS total, count(*) - count(value) AS nulls, count(value) AS remaining
FROM (SELECT 'post_link' AS field, post_link AS value FROM saved_posts
      UNION ALL
      SELECT field, value FROM rule_sheet UNPIVOT INCLUDE NULLS (
          value FOR field IN (agent_name, name_fragment, owner_phrase, agent_phrase, profile_phrase)))
GROUP BY field
"""

SEGMENT_COUNTS_SQL = f"""
SELECT segment, count(row_id) AS posts, (sum(count(row_id)) OVER ())::BIGINT AS total
FROM (VALUES ('seeker'), ('renter')) segments(segment)
LEFT JOIN ({triage_sql.TRIAGED_POSTS_SQL}) USING (segment)
GROUP BY segment
"""

TOP_BROKER_AUTHORS_SQL = f"{triage_sql.BROKER_AUTHOR_COUNTS_SQL} LIMIT 5"

CSV_EXPORT_SQL = f"""
SELECT row_id, run_id, nullif(date, '') AS date, nullif(author, '') AS author,
       nullif(shared_author, '') AS shared_author, nullif(content, '') AS content,
       nullif(post_link, '') AS post_link, nullif(post_id, '') AS post_id, segment, status
FROM ({triage_sql.TRIAGED_POSTS_SQL})
"""

UNLISTED_BY_NAME_SQL = f"""
SELECT row_id, author FROM saved_posts
WHERE NOT {rules_sql.any_term("agent_name", rules_sql.is_name("author"))}
"""

UNLISTED_BY_FRAGMENT_SQL = f"""
SELECT row_id, author FROM saved_posts
WHERE NOT {rules_sql.any_term("name_fragment", rules_sql.has_fragment("author"))}
"""

SIGHTING_AGES_SQL = f"""
SELECT {SIGHTING_KEY}, fetched_at::DATE - post_date AS age_days, {feed_sql.stale()} AS stale
FROM ({feed_sql.DATED_SIGHTINGS_SQL})
"""

STALE_CUTOFFS_SQL = f"""
SELECT run_id, group_id, min(seq) AS cutoff_seq
FROM ({feed_sql.GATE_OUTCOMES_SQL})
WHERE stale_count >= 5
GROUP BY ALL
"""

FIRST_SIGHTING_PER_LINK_SQL = """
SELECT run_id, group_id, min(seq) AS seq, post_link FROM feed_sightings WHERE post_link <> '' GROUP BY ALL
"""

CAPPED_POSTS_SQL = f"""
SELECT run_id, group_id, min(seq) AS seq,
       row_number() OVER (PARTITION BY run_id, group_id ORDER BY min(seq)) AS accepted_no, post_link
FROM feed_sightings
WHERE post_link <> '' AND error IS NULL AND NOT {rules_sql.BLOCKED}
GROUP BY run_id, group_id, post_link
QUALIFY accepted_no <= 100
"""

ALL_POSTS_SQL = f"""
SELECT run_id, group_id, {POST} FROM saved_posts
UNION ALL
SELECT run_id, group_id, {POST} FROM ({feed_sql.ACCEPTED_POSTS_SQL})
"""

GROUP_OUTCOMES_SQL = f"""
SELECT group_id, outcome, count(*) AS sightings FROM ({feed_sql.GATE_OUTCOMES_SQL}) GROUP BY ALL
"""

OWNER_TITLES_SQL = f"""
SELECT fetch_id, title, {portal_sql.HAS_OWNER_TITLE} AS owner_title FROM listing_details WHERE has_detail
"""

BROKER_TEXTS_SQL = f"""
SELECT fetch_id, 'detail' AS kind, {portal_sql.HAS_BROKER_TEXT} AS is_agent FROM listing_details WHERE has_detail
UNION ALL
SELECT fetch_id, 'profile', {portal_sql.HAS_BROKER_PROFILE} FROM member_profiles
"""

LISTING_PROFILES_SQL = f"""
SELECT run_id, url, profile_id, {portal_sql.PROFILE_URL} AS profile_url, profile_found, agent_profile
FROM ({portal_sql.PROFILED_LISTINGS_SQL})
"""

CLASSIFIED_LISTINGS_SQL = f"""
SELECT run_id, url, owner, count(*) AS visits, listing_count, owner_class
FROM ({portal_sql.OWNER_LISTINGS_SQL})
GROUP BY ALL
"""

PARSED_PRICES_SQL = f"""
SELECT fetch_id, price_text, {portal_sql.PRICE} AS price, price_value
FROM listing_details JOIN ({portal_sql.LISTING_NUMBERS_SQL}) USING (fetch_id)
"""

NORMALIZED_TEXTS_SQL = """
SELECT fetch_id, replace(lower(owner), ' ', '') AS owner, lower(replace(content, '-', ' ')) AS content,
       [replace(replace(entry, chr(10), ''), ' ', '') FOR entry IN properties] AS properties
FROM listing_details
WHERE has_detail
"""

ENTITY_URLS_SQL = f"""
SELECT 'group' AS kind, group_id AS id, {publishing_sql.GROUP_URL} AS url FROM feed_sightings
UNION
SELECT 'profile', profile_id, {portal_sql.PROFILE_URL}
FROM (SELECT {portal_sql.PROFILE_ID} AS profile_id FROM listing_details)
WHERE profile_id IS NOT NULL
"""

PAIRING_NUMBERS_SQL = f"""
SELECT campaign_id, 'room' AS kind, room_no AS ordinal, room AS value FROM ({publishing_sql.ROOM_IMAGES_SQL})
UNION ALL
SELECT campaign_id, 'message', ordinal, message FROM ({publishing_sql.NUMBERED_MESSAGES_SQL})
"""

MESSAGE_BODIES_SQL = (
    f"SELECT campaign_id, ordinal, body FROM ({publishing_sql.NUMBERED_MESSAGES_SQL})"
)

POSTING_ORDER_SQL = f"""
SELECT campaign_id, post_no, room, group_id FROM ({publishing_sql.PUBLICATION_PLAN_SQL})
"""
