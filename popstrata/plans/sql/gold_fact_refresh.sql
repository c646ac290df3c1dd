WITH old_calls AS (
    FROM calls
    WHERE landed_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY video_key ORDER BY fetched_at DESC, response_id DESC) = 1
),
sides AS (
    SELECT id_video,
           if(o.views > 0, o.views, NULL) AS old_vues, if(o.views > 0, o.likes, NULL) AS old_likes,
           if(v.vues > 0, v.vues, NULL) AS new_vues, if(v.vues > 0, v.likes, NULL) AS new_likes,
           count(*) AS n_fact_rows
    FROM dim_videos v
    JOIN dim_groups ON artist_nf IS NOT DISTINCT FROM nom_du_groupe
    LEFT JOIN old_calls o USING (video_key)
    GROUP BY ALL
)
SELECT id_video,
       CASE WHEN old_vues IS NULL THEN 'insert'
            WHEN new_vues IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       * EXCLUDE id_video
FROM sides
WHERE old_vues IS DISTINCT FROM new_vues OR old_likes IS DISTINCT FROM new_likes
