WITH days AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY video_key, fetch_day ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT video_key, fetch_day, views, likes, (fetch_day - lag(fetch_day) OVER w)::INT AS days_since,
       views - lag(views) OVER w AS views_gained, likes - lag(likes) OVER w AS likes_gained,
       views_gained / days_since AS views_per_day
FROM days
WINDOW w AS (PARTITION BY video_key ORDER BY fetch_day)
