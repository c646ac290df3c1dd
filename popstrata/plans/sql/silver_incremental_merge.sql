WITH numbered AS (
    SELECT *, 1 + (loaded_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00')::INT
                + (loaded_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00')::INT AS load_no
    FROM bronze_videos
),
records AS (
    SELECT first(line_no ORDER BY load_no, line_no) AS first_line_no, min(load_no) AS first_load,
           max(load_no) AS last_load, count(*) AS times_seen, * EXCLUDE (line_no, loaded_at, load_no)
    FROM numbered
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_load, first_line_no) AS id_video, first_line_no AS line_no,
       artist, video, first_load, last_load, times_seen
FROM records
