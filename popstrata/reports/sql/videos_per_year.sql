WITH years AS (
    SELECT unnest(generate_series(min(release_year), max(release_year)))::INT AS release_year
    FROM silver_video_records
)
SELECT release_year, count(line_no) AS n_videos, count(DISTINCT artist_nf) AS n_artists,
       n_videos - lag(n_videos) OVER (ORDER BY release_year) AS change_videos,
       (sum(n_videos) OVER (ORDER BY release_year))::BIGINT AS running_videos
FROM years LEFT JOIN silver_video_records USING (release_year)
GROUP BY release_year
