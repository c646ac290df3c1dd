WITH misses AS (
    SELECT response_id FROM stats_responses
    WHERE http_status = 200 AND json_extract(if(json_valid(body), body, NULL), '$.items')::TEXT = '[]'
),
-- A spell begins with a usable response and lasts until the next one.
spells AS (
    SELECT *, response_id IN (FROM misses) AS miss,
           sum(usable::INT) OVER (PARTITION BY video_key ORDER BY fetched_at, response_id) AS spell,
           sum(usable::INT) OVER (PARTITION BY video_key) AS last_spell
    FROM calls
)
SELECT video_key,
       CASE WHEN count(response_id) = 0 THEN 'never_asked'
            WHEN NOT bool_or(usable OR miss) THEN 'unanswered'
            WHEN NOT bool_or(usable) THEN 'never_found'
            WHEN bool_or(miss AND spell = last_spell) THEN 'vanished'
            ELSE 'available' END AS state,
       max(fetched_at) FILTER (usable) AS last_seen_at,
       max(views) FILTER (spell = last_spell) AS last_views,
       count(*) FILTER (spell = last_spell AND NOT usable) AS n_failed_since,
       min(fetched_at) FILTER (spell = last_spell AND miss) AS missing_since,
       count(DISTINCT spell) FILTER (miss AND spell > 0 AND spell < last_spell) AS n_returns
FROM (SELECT DISTINCT video_key FROM video_records WHERE video_key IS NOT NULL)
LEFT JOIN spells USING (video_key)
GROUP BY video_key
