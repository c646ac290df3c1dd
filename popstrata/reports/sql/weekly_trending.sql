WITH weeks AS (
    SELECT video_key, date_trunc('week', fetch_day)::DATE AS week_start,
           first(views ORDER BY fetched_at DESC, response_id DESC) AS views
    FROM readings
    GROUP BY ALL
),
listed AS (SELECT video_key, first(artist_nf ORDER BY line_no) AS artist FROM video_records GROUP BY 1)
SELECT this.week_start,
       (row_number() OVER (
           PARTITION BY this.week_start ORDER BY this.views - earlier.views DESC, this.video_key
       ))::INT AS place,
       this.video_key, artist, this.views - earlier.views AS views_gained
FROM weeks this
JOIN listed USING (video_key)
JOIN weeks earlier ON earlier.video_key = this.video_key AND earlier.week_start = this.week_start - 7
WHERE views_gained > 0
QUALIFY place <= 10
