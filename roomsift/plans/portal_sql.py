"""DuckDB SQL equivalents of the portal jobs."""

from roomsift.plans.rules_sql import SINGLE_OVERRIDE, any_term, listed_by, status

VISIT_KEY = "run_id, start_no, hop, link_no"
HAS_OWNER_TITLE = any_term("owner_phrase", "contains(title, term)")
HAS_BROKER_TEXT = f"({status('content', SINGLE_OVERRIDE)} = 'agent')"
HAS_BROKER_PROFILE = (
    f"({status('profile_text', SINGLE_OVERRIDE, 'profile_phrase')} = 'agent')"
)
PRICE = r"regexp_replace(price_text, '[^\p{Nd}-]', '', 'g')"
PROFILE_ID = r"nullif(regexp_extract(onclick, 'gotoReviewpage\(''([0-9]+)''\)', 1), '')"
PROFILE_URL = "'https://portal.example/profile/' || profile_id || '/member_info.html'"


def build_latest_fetch_sql(table: str, keys: str) -> str:
    """Build a query that selects the latest fetch per key."""
    order_by = "fetched_at DESC, fetch_id DESC"
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def _property(index: int) -> str:
    return f"replace(replace(properties[{index}], chr(10), ''), ' ', '')"


def _to_ascii_digits(text: str) -> str:
    return f"translate({text}, '๐๑๒๓๔๕๖๗๘๙', '0123456789')"


def _to_bigint(digits: str) -> str:
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 12 THEN {digits}::BIGINT END"


LISTING_PAGES_SQL = build_latest_fetch_sql("listing_details", "run_id, url")

LISTING_NUMBERS_SQL = rf"""
SELECT fetch_id, url,
       CASE WHEN len(prices) = 1 THEN {_to_bigint("prices[1]")} END AS price_value,
       CASE WHEN area <> '' AND NOT regexp_matches(area, '[0-9]{{13}}') THEN area::DOUBLE END AS area_sqm,
       {_to_bigint("floor")} AS floor_no,
       CASE WHEN lower({_property(3)}) IN ('studio', 'สตูดิโอ') THEN 0
            ELSE {_to_bigint("beds")} END AS bedrooms,
       {_to_bigint("baths")} AS bathrooms
FROM (SELECT *,
             regexp_extract_all(replace({_to_ascii_digits("price_text")}, ',', ''), '[0-9]+') AS prices,
             regexp_extract({_to_ascii_digits(_property(1))}, '^[0-9]+(\.[0-9]+)?') AS area,
             regexp_extract({_to_ascii_digits(_property(2))}, '^[0-9]+') AS floor,
             regexp_extract({_to_ascii_digits(_property(3))}, '^[0-9]+') AS beds,
             regexp_extract({_to_ascii_digits(_property(4))}, '^[0-9]+') AS baths
      FROM listing_details WHERE has_detail)
"""

ROOM_RECORDS_SQL = f"""
SELECT run_id, strftime(fetched_at, '%d/%m/%Y') AS date, condo_name, NULL::VARCHAR AS building,
       {_property(2)} AS floor, {_property(1)} AS area,
       {_property(3)} AS bedroom, {_property(4)} AS bathroom, {PRICE} AS price,
       NULL::VARCHAR AS phone, owner, NULL::VARCHAR AS room_number, NULL::VARCHAR AS line_id, url,
       (condo_name || owner || price || area || floor || bedroom || bathroom) IS NULL AS incomplete
FROM ({LISTING_PAGES_SQL})
WHERE has_detail
"""

WALKED_PAGES_SQL = f"""
WITH RECURSIVE stored AS (
    SELECT run_id, url, links, CASE WHEN next_text = ' Next ›' THEN next_url END AS onward_url
    FROM ({build_latest_fetch_sql("search_pages", "run_id, url")})
),
starts AS (
    SELECT run_id, generate_subscripts(targets, 1)::BIGINT AS start_no, unnest(targets) AS start_url
    FROM crawl_runs WHERE job = 'portal' AND stored_as = 'fields'
),
walk AS (
    SELECT s.run_id, start_no, 1::BIGINT AS hop, start_url, url, links, onward_url
    FROM starts s JOIN stored p ON p.run_id = s.run_id AND p.url = s.start_url
    UNION ALL
    SELECT w.run_id, start_no, hop + 1, start_url, p.url, p.links, p.onward_url
    FROM walk w JOIN stored p ON p.run_id = w.run_id AND p.url = w.onward_url
    WHERE hop < 50
)
SELECT *, CASE WHEN hop < max(hop) OVER (PARTITION BY run_id, start_no) THEN NULL
               WHEN onward_url IS NULL THEN 'last_page'
               WHEN hop = 50 THEN 'page_cap' ELSE 'not_stored' END AS stop_reason
FROM walk
"""

PAGINATION_CHAIN_SQL = f"""
SELECT run_id, start_no, hop, start_url, url, coalesce(list_count(links), 0) AS link_count, stop_reason
FROM ({WALKED_PAGES_SQL})
"""

WALKED_LINKS_SQL = f"""
FROM (SELECT run_id, start_no, start_url, hop,
             generate_subscripts(links, 1)::BIGINT AS link_no, unnest(links) AS url
      FROM ({WALKED_PAGES_SQL}))
WHERE url IS NOT NULL
"""

LISTING_VISITS_SQL = f"""
SELECT {VISIT_KEY}, url, fetch_id, title, owner
FROM ({WALKED_LINKS_SQL}) JOIN ({LISTING_PAGES_SQL}) USING (run_id, url)
WHERE has_detail
"""

PROFILED_LISTINGS_SQL = f"""
SELECT l.*, p.run_id IS NOT NULL AS profile_found, {HAS_BROKER_PROFILE} AS agent_profile
FROM (SELECT *, {PROFILE_ID} AS profile_id FROM ({LISTING_PAGES_SQL}) WHERE has_detail) l
LEFT JOIN ({build_latest_fetch_sql("member_profiles", "run_id, profile_id")}) p
  ON p.run_id = l.run_id AND p.profile_id = l.profile_id
"""

LISTING_OUTCOMES_SQL = f"""
SELECT run_id, url, fetch_id, owner,
       CASE WHEN {HAS_OWNER_TITLE} THEN 'kept_by_title'
            WHEN name_test IS NOT NULL THEN 'rejected_' || name_test
            WHEN {HAS_BROKER_TEXT} THEN 'rejected_text'
            WHEN agent_profile THEN 'rejected_profile'
            ELSE 'kept' END AS outcome
FROM (SELECT *, {listed_by("owner")} AS name_test FROM ({PROFILED_LISTINGS_SQL}))
"""

OWNER_LISTINGS_SQL = f"""
SELECT {VISIT_KEY}, url, date, condo_name, floor, area, bedroom, bathroom, price, owner,
       count(*) OVER (PARTITION BY run_id, owner) AS listing_count,
       CASE WHEN listing_count < 4 THEN 'owner' ELSE 'expected_agent' END AS owner_class
FROM ({WALKED_LINKS_SQL})
JOIN ({ROOM_RECORDS_SQL}) USING (run_id, url)
JOIN ({LISTING_OUTCOMES_SQL}) USING (run_id, url, owner)
WHERE outcome IN ('kept', 'kept_by_title')
"""

OWNER_COUNTS_SQL = f"""
SELECT run_id, owner, owner_class, listing_count, count(DISTINCT url) AS distinct_urls,
       owner_class = 'expected_agent' AND distinct_urls < 4 AS only_by_repeats,
       row_number() OVER (PARTITION BY run_id, owner_class ORDER BY listing_count DESC, owner) AS position
FROM ({OWNER_LISTINGS_SQL})
GROUP BY run_id, owner, owner_class, listing_count
"""

OWNER_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold,
       count(*) FILTER (listing_count >= threshold) AS suspected_posters,
       coalesce(sum(listing_count) FILTER (listing_count >= threshold), 0)::BIGINT AS suspected_rooms,
       count(*) FILTER (listing_count < threshold) AS owner_posters,
       coalesce(sum(listing_count) FILTER (listing_count < threshold), 0)::BIGINT AS owner_rooms
FROM range(2, 11) thresholds(threshold) LEFT JOIN ({OWNER_COUNTS_SQL}) ON true
GROUP BY threshold
"""

LISTING_FUNNEL_SQL = f"""
WITH walks AS (SELECT run_id, start_no, start_url, count(*) AS pages FROM ({WALKED_PAGES_SQL}) GROUP BY ALL)
SELECT run_id, start_no, start_url, pages, count(link_no) AS links,
       count(link_no) FILTER (has_detail IS NULL) AS not_stored,
       count(*) FILTER (NOT has_detail) AS no_detail,
       count(*) FILTER (outcome = 'rejected_name') AS rejected_name,
       count(*) FILTER (outcome = 'rejected_fragment') AS rejected_fragment,
       count(*) FILTER (outcome = 'rejected_text') AS rejected_text,
       count(*) FILTER (outcome = 'rejected_profile') AS rejected_profile,
       count(*) FILTER (outcome = 'kept_by_title') AS kept_by_title,
       count(*) FILTER (outcome = 'kept') AS kept
FROM walks
LEFT JOIN ({WALKED_LINKS_SQL}) USING (run_id, start_no, start_url)
LEFT JOIN ({LISTING_PAGES_SQL}) USING (run_id, url)
LEFT JOIN ({LISTING_OUTCOMES_SQL}) USING (run_id, url)
GROUP BY run_id, start_no, start_url, pages
"""

LISTING_RUN_CHANGES_SQL = f"""
WITH crawls AS (
    SELECT start_url, run_id,
           lag(run_id) OVER (PARTITION BY start_url ORDER BY started_at, run_id) AS previous_run_id
    FROM (SELECT DISTINCT start_url, run_id FROM ({WALKED_PAGES_SQL})) JOIN crawl_runs USING (run_id)
    WHERE finished_at IS NOT NULL
),
listed AS (
    SELECT DISTINCT start_url, run_id, url, price_value
    FROM ({WALKED_LINKS_SQL})
    JOIN ({LISTING_PAGES_SQL}) USING (run_id, url)
    JOIN ({LISTING_NUMBERS_SQL}) USING (fetch_id, url)
),
newer AS (
    SELECT start_url, run_id, url, previous_run_id, price_value AS new_price, true AS is_listed
    FROM crawls JOIN listed USING (start_url, run_id)
    WHERE previous_run_id IS NOT NULL
),
older AS (
    SELECT c.start_url, c.run_id, url, previous_run_id, price_value AS old_price, true AS was_listed
    FROM crawls c JOIN listed l ON l.start_url = c.start_url AND l.run_id = c.previous_run_id
)
SELECT start_url, run_id, url, previous_run_id,
       CASE WHEN was_listed IS NULL THEN 'new' WHEN is_listed IS NULL THEN 'gone'
            WHEN old_price <> new_price THEN 'repriced' END AS change,
       old_price, new_price
FROM newer FULL JOIN older USING (start_url, run_id, url, previous_run_id)
WHERE change IS NOT NULL
"""

CRAWL_FRONTIER_SQL = f"""
SELECT run_id, 'search' AS kind, url
FROM (SELECT run_id, unnest(targets) AS url FROM crawl_runs WHERE job = 'portal' AND stored_as = 'fields')
ANTI JOIN search_pages USING (run_id, url)
WHERE url IS NOT NULL
UNION
SELECT run_id, 'search', onward_url FROM ({WALKED_PAGES_SQL}) WHERE stop_reason = 'not_stored'
UNION
SELECT run_id, 'detail', url FROM ({WALKED_LINKS_SQL}) ANTI JOIN listing_details USING (run_id, url)
UNION
SELECT run_id, 'profile', {PROFILE_URL}
FROM ({WALKED_LINKS_SQL})
JOIN ({LISTING_OUTCOMES_SQL}) USING (run_id, url)
JOIN ({PROFILED_LISTINGS_SQL}) USING (run_id, url)
WHERE outcome = 'kept' AND profile_id IS NOT NULL AND NOT profile_found
"""

SAME_UNIT_LISTINGS_SQL = f"""
SELECT url, min(url) OVER unit AS unit_url, owner, count(DISTINCT owner) OVER unit AS posters,
       price_value, min(price_value) FILTER (price_value > 0) OVER unit AS lowest_price,
       CASE WHEN price_value > 0 THEN price_value - lowest_price END AS markup
FROM ({build_latest_fetch_sql("listing_details", "url")}) JOIN ({LISTING_NUMBERS_SQL}) USING (fetch_id, url)
WHERE owner IS NOT NULL AND condo_name IS NOT NULL AND floor_no + area_sqm + bedrooms IS NOT NULL
WINDOW unit AS (PARTITION BY condo_name, floor_no, area_sqm, bedrooms)
QUALIFY posters >= 2
"""
