SELECT nom_du_groupe,
       (row_number() OVER (PARTITION BY nom_du_groupe ORDER BY vues DESC, id_video))::INT AS place,
       id_video, lien_video, vues, ratio_engagement,
       vues / sum(vues) OVER (PARTITION BY nom_du_groupe) AS vues_share
FROM named_facts
QUALIFY place <= 3
