SELECT line_no, video_key, fetched_at, views, likes, comments
FROM silver_video_records LEFT JOIN latest_calls USING (video_key)
