WITH names AS (
    SELECT release_year, sum(vues) AS name_vues,
           sum(sum(vues)) OVER (PARTITION BY release_year) AS year_vues,
           row_number() OVER w AS place, sum(sum(vues)) OVER w AS running_vues
    FROM named_facts
    WHERE release_year IS NOT NULL
    GROUP BY release_year, nom_du_groupe
    WINDOW w AS (PARTITION BY release_year ORDER BY sum(vues) DESC, nom_du_groupe)
)
SELECT release_year, count(*) AS n_groups, sum(name_vues)::BIGINT AS total_vues,
       sum(name_vues / year_vues) FILTER (place <= 10) AS top_ten_share,
       sum(pow(name_vues / year_vues, 2)) AS squared_shares,
       min(place) FILTER (2 * running_vues >= year_vues) AS groups_for_half
FROM names
GROUP BY release_year
