WITH loads(load_no, ends_at) AS (
    VALUES (1, TIMESTAMPTZ '2024-10-01 00:00:00+00'), (2, TIMESTAMPTZ '2024-12-01 00:00:00+00'),
           (3, TIMESTAMPTZ 'infinity')
),
arrivals AS (
    SELECT min(load_no) AS first_load, first(line_no ORDER BY load_no, line_no) AS first_line_no,
           * EXCLUDE (line_no, loaded_at, load_no, ends_at)
    FROM bronze_videos JOIN loads ON loaded_at < ends_at
    GROUP BY ALL
),
videos AS (
    SELECT row_number() OVER (ORDER BY first_load, line_no) AS id_video, first_load, artist_nf, video_key
    FROM arrivals JOIN video_records ON line_no = first_line_no
),
counts AS (
    SELECT load_no, ends_at, video_key, views, likes
    FROM calls JOIN loads ON landed_at < ends_at
    QUALIFY row_number() OVER (PARTITION BY load_no, video_key ORDER BY fetched_at DESC, response_id DESC) = 1
),
facts AS (
    SELECT load_no, nullif(artist_nf, '') AS exported_name, id_video, views, likes, count(*) AS n_rows
    FROM videos JOIN counts USING (video_key) JOIN dim_groups g ON artist_nf IS NOT DISTINCT FROM g.nom_du_groupe
    WHERE first_load <= load_no AND views > 0 AND (g.genre, g.line_no, load_no) IN (
        SELECT (genre, first_line_no, l.load_no)
        FROM (SELECT min(line_no) AS first_line_no, min(loaded_at) AS arrived_at, * EXCLUDE (line_no, loaded_at)
              FROM bronze_groups GROUP BY ALL)
        JOIN loads l ON arrived_at < l.ends_at
    )
    GROUP BY ALL
)
SELECT load_no, exported_name AS nom_du_groupe, sum(n_rows)::BIGINT AS n_fact_rows, count(*) AS n_videos,
       sum(views)::BIGINT AS total_vues, sum(likes)::BIGINT AS total_likes,
       first(id_video ORDER BY views DESC, id_video) AS top_id_video
FROM facts
GROUP BY ALL
