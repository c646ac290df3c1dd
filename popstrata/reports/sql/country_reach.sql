WITH members AS (
    SELECT country_nf, nom_du_groupe, name_vues / count(*) OVER (PARTITION BY nom_du_groupe) AS fraction
    FROM silver_idols
    JOIN (SELECT nom_du_groupe, sum(vues) AS name_vues FROM named_facts GROUP BY 1)
        ON group_name_nf = nom_du_groupe
)
SELECT country_nf AS country, count(*) AS n_idols, count(DISTINCT nom_du_groupe) AS n_groups,
       sum(fraction) AS attributed_vues
FROM members
GROUP BY country_nf
