"""DuckDB SQL equivalents of the publishing jobs."""

GROUP_URL = "'https://social.example/groups/' || group_id"

DISTINCT_ATTEMPTS_SQL = """
SELECT DISTINCT * REPLACE (coalesce(success, false) AS success) FROM delivery_attempts
"""

TARGET_GROUPS_SQL = f"""
SELECT *, {GROUP_URL} AS group_url
FROM (SELECT campaign_id, generate_subscripts(group_ids, 1) AS place, unnest(group_ids) AS group_id
      FROM campaigns)
WHERE group_id IS NOT NULL
"""

NUMBERED_MESSAGES_SQL = """
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY message) AS ordinal,
       message, message || coalesce(footer, '') AS body
FROM (SELECT campaign_id, footer, unnest(messages) AS message FROM campaigns)
WHERE message IS NOT NULL
"""

ROOM_FILES_SQL = """
SELECT DISTINCT campaign_id, split_part(path, '/', 1) AS room, path, size_bytes
FROM media_files
WHERE NOT is_dir AND regexp_full_match(path, '[^./][^/]*/([^./][^/]*)?')
"""

ROOM_IMAGES_SQL = f"""
WITH rooms AS (
    SELECT DISTINCT campaign_id, split_part(path, '/', 1) AS room
    FROM media_files
    WHERE regexp_matches(path, '^[^./]') AND (is_dir OR contains(path, '/'))
)
SELECT campaign_id, room, row_number() OVER (PARTITION BY campaign_id ORDER BY room) AS room_no,
       coalesce(list(path ORDER BY path) FILTER (path IS NOT NULL), []) AS images,
       count(path) AS image_count
FROM rooms LEFT JOIN ({ROOM_FILES_SQL}) USING (campaign_id, room)
GROUP BY campaign_id, room
"""

ROOM_MESSAGE_PAIRS_SQL = f"""
SELECT campaign_id, ordinal, room, message,
       CASE WHEN message IS NULL THEN 'no_message' WHEN room IS NULL THEN 'spare'
            WHEN starts_with(message, room || '.') THEN 'aligned' ELSE 'shifted' END AS verdict
FROM (SELECT campaign_id, room, room_no AS ordinal FROM ({ROOM_IMAGES_SQL}))
FULL JOIN ({NUMBERED_MESSAGES_SQL}) USING (campaign_id, ordinal)
WHERE campaign_id IN (SELECT campaign_id FROM campaigns)
"""

EXISTING_MEDIA_SQL = """
WITH noted AS (
    SELECT *, EXISTS (FROM media_files m WHERE m.campaign_id = n.campaign_id AND m.path = n.path) AS found
    FROM (SELECT campaign_id, generate_subscripts(image_paths, 1) AS place, unnest(image_paths) AS path
          FROM campaigns) n
    WHERE path IS NOT NULL
)
SELECT campaign_id, split_part(path, '/', 1) AS room,
       coalesce(list(path ORDER BY place) FILTER (found), []) AS existing,
       coalesce(list(path ORDER BY place) FILTER (NOT found), []) AS missing,
       len(existing) = 0 AS text_only
FROM noted
GROUP BY campaign_id, room
"""

PUBLICATION_PLAN_SQL = f"""
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY room, place) AS post_no,
       room, group_id, group_url, body, images, CASE WHEN body IS NULL THEN 'no_message' END AS error
FROM (SELECT *, room_no AS ordinal FROM ({ROOM_IMAGES_SQL}))
JOIN ({TARGET_GROUPS_SQL}) USING (campaign_id)
LEFT JOIN ({NUMBERED_MESSAGES_SQL}) USING (campaign_id, ordinal)
"""

REMAINING_POSTS_SQL = f"""
WITH planned AS (
    FROM ({PUBLICATION_PLAN_SQL})
    WHERE error IS NULL
    QUALIFY post_no = min(post_no) OVER (PARTITION BY campaign_id, room, group_url)
)
SELECT campaign_id, post_no, row_number() OVER (PARTITION BY campaign_id ORDER BY post_no) AS queue_no,
       room, group_url, body, images, count(seq) AS attempts, max(attempted_at) AS last_attempted_at
FROM planned LEFT JOIN ({DISTINCT_ATTEMPTS_SQL}) USING (campaign_id, room, group_url)
GROUP BY campaign_id, post_no, room, group_url, body, images
HAVING count(*) FILTER (success) = 0
"""

DELIVERY_OUTCOMES_SQL = f"""
SELECT campaign_id, group_url,
       coalesce(last(success ORDER BY attempted_at, run_id, seq), false) AS success,
       count(seq) AS attempts, max(attempted_at) AS last_attempted_at
FROM (SELECT DISTINCT campaign_id, group_url FROM ({TARGET_GROUPS_SQL}))
LEFT JOIN ({DISTINCT_ATTEMPTS_SQL}) USING (campaign_id, group_url)
GROUP BY campaign_id, group_url
"""

RUN_DURATIONS_SQL = f"""
SELECT run_id, count(*) AS attempts, min(attempted_at) AS started_at, max(attempted_at) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds,
       printf('%d:%02d:%02d', seconds // 3600, seconds % 3600 // 60, seconds % 60) AS duration
FROM ({DISTINCT_ATTEMPTS_SQL})
GROUP BY run_id
"""

GROUP_DELIVERY_HEALTH_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY group_url, run_id ORDER BY seq) AS place,
           count(*) OVER (PARTITION BY group_url, run_id) AS places
    FROM ({DISTINCT_ATTEMPTS_SQL})
),
streaks AS (
    SELECT *, place - max(if(success, place, 0)) OVER (PARTITION BY group_url, run_id ORDER BY seq) AS streak
    FROM placed
)
SELECT group_url, count(*) AS attempts, count(*) FILTER (success) AS successes,
       successes / attempts AS success_rate, count(DISTINCT campaign_id) AS campaign_count,
       max(streak) AS longest_failure_streak,
       count(*) FILTER (place = places AND streak >= 3) AS limited_runs,
       max(attempted_at) FILTER (success) AS last_success_at
FROM streaks
GROUP BY group_url
"""
