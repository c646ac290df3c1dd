WITH names AS (
    SELECT nom_du_groupe, count(*) FILTER (genre = 'Boy Group') AS n_boy_rows,
           count(*) FILTER (genre = 'Girl Group') AS n_girl_rows
    FROM dim_groups
    GROUP BY 1
    HAVING count(*) > 1
),
videos AS (SELECT nom_du_groupe AS artist, id_video, vues, count(*) - 1 AS n_extra FROM fact_pairs GROUP BY ALL)
SELECT names.*, count(id_video) AS n_videos, coalesce(sum(n_extra), 0)::BIGINT AS extra_fact_rows,
       coalesce(sum(n_extra * vues), 0)::BIGINT AS extra_vues
FROM names LEFT JOIN videos ON artist IS NOT DISTINCT FROM nom_du_groupe
GROUP BY ALL
