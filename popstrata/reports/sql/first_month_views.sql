SELECT line_no, video_key, fetched_at, (fetch_day - released)::INT AS age_days, views, likes
FROM silver_video_records JOIN readings USING (video_key)
WHERE age_days BETWEEN 0 AND 29
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY fetched_at DESC, response_id DESC) = 1
