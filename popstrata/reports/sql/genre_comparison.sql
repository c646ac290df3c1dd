SELECT genre, count(DISTINCT nom_du_groupe) AS n_groups, count(*) AS n_videos,
       sum(vues)::BIGINT AS total_vues, sum(likes)::BIGINT AS total_likes,
       avg(vues) AS mean_vues, avg(likes) AS mean_likes, total_likes / total_vues AS pooled_ratio
FROM (SELECT DISTINCT genre, id_video, nom_du_groupe, vues, likes FROM fact_pairs)
GROUP BY genre
