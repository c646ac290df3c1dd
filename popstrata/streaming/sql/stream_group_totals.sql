SELECT artist_nf AS nom_du_groupe, count(*) AS n_videos, sum(views)::BIGINT AS total_vues,
       sum(likes)::BIGINT AS total_likes
FROM silver_video_records
JOIN latest_readings USING (video_key)
SEMI JOIN dim_groups ON artist_nf = dim_groups.nom_du_groupe
GROUP BY artist_nf
