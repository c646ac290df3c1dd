SELECT genre, release_year - debut_year AS career_year, count(DISTINCT nom_du_groupe) AS n_groups,
       count(*) AS n_videos, median(vues::DOUBLE) AS median_vues, sum(likes) / sum(vues) AS pooled_ratio
FROM current_groups JOIN dim_videos ON artist_nf = nom_du_groupe
WHERE vues > 0 AND career_year >= 0
GROUP BY genre, career_year
