SELECT response_id, video_key, fetched_at, views, lag(views) OVER w AS previous_views,
       max(views) OVER w AS peak_views
FROM readings
WINDOW w AS (PARTITION BY video_key ORDER BY fetched_at, response_id)
QUALIFY views < previous_views
