WITH daily AS (
    SELECT response_id FROM readings
    QUALIFY row_number() OVER (PARTITION BY video_key, fetch_day ORDER BY fetched_at DESC, response_id DESC) = 1
),
judged AS (
    SELECT response_id, video_key, fetch_day, fetched_at, http_status, body_chars,
           CASE WHEN fetched_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'recent'
                WHEN response_id IN (SELECT response_id FROM latest_calls) THEN 'latest'
                WHEN response_id IN (FROM daily) THEN 'daily' END AS kept_as
    FROM calls
    JOIN (SELECT DISTINCT response_id, length(body) AS body_chars FROM stats_responses) USING (response_id)
)
FROM judged WHERE kept_as IS NOT NULL
