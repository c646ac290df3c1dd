SELECT genre, nom_du_groupe, id_group, company,
       (SELECT count(*) FROM silver_idols WHERE group_name_nf = nom_du_groupe) AS n_idols,
       (SELECT count(DISTINCT country_nf) FROM silver_idols WHERE group_name_nf = nom_du_groupe) AS n_countries,
       count(id_video) AS n_videos, coalesce(sum(vues), 0)::BIGINT AS total_vues,
       coalesce(sum(likes), 0)::BIGINT AS total_likes,
       min(released) AS first_release, max(released) AS last_release,
       first(id_video ORDER BY vues DESC, id_video) FILTER (vues IS NOT NULL) AS top_id_video
FROM current_groups LEFT JOIN dim_videos ON artist_nf = nom_du_groupe
GROUP BY genre, nom_du_groupe, id_group, company
