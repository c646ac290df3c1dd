SELECT (row_number() OVER (ORDER BY sum(vues) DESC, nom_du_groupe))::INT AS place, nom_du_groupe,
       count(*) AS n_videos, sum(vues)::BIGINT AS total_vues, sum(likes)::BIGINT AS total_likes,
       sum(vues) / sum(sum(vues)) OVER () AS vues_share
FROM named_facts
GROUP BY nom_du_groupe
QUALIFY place <= 10
