WITH due AS (
    SELECT video_key,
           CASE WHEN response_id IS NULL THEN 'never'
                WHEN NOT usable THEN 'failed'
                WHEN fetched_at + INTERVAL 720 HOUR < (SELECT max(fetched_at) FROM stats_responses)
                    THEN 'stale' END AS reason,
           fetched_at AS last_tried_at
    FROM (SELECT DISTINCT video_key FROM video_records WHERE video_key IS NOT NULL)
    LEFT JOIN latest_calls USING (video_key)
)
SELECT *,
       row_number() OVER (
           ORDER BY list_position(['never', 'failed', 'stale'], reason), last_tried_at, video_key
       ) AS queue_no,
       (queue_no + 49) // 50 AS batch_no
FROM due
WHERE reason IS NOT NULL
