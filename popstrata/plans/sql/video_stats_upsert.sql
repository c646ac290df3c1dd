SELECT video_key, n_calls, last_tried_at, fetched_at AS counts_at, views, likes, comments
FROM (SELECT video_key, count(*) AS n_calls, max(fetched_at) AS last_tried_at FROM calls GROUP BY video_key)
LEFT JOIN latest_readings USING (video_key)
