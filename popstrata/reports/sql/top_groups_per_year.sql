WITH placed AS (
    SELECT release_year, genre,
           (row_number() OVER (
               PARTITION BY release_year, genre ORDER BY sum(vues) DESC, nom_du_groupe
           ))::INT AS place,
           nom_du_groupe, sum(vues)::BIGINT AS total_vues
    FROM (SELECT DISTINCT release_year, genre, nom_du_groupe, id_video, vues FROM fact_pairs)
    WHERE release_year IS NOT NULL AND nom_du_groupe IS NOT NULL
    GROUP BY release_year, genre, nom_du_groupe
)
SELECT this.*, earlier.place AS previous_place
FROM placed this
LEFT JOIN placed earlier
    ON earlier.genre = this.genre AND earlier.nom_du_groupe = this.nom_du_groupe
    AND earlier.release_year = this.release_year - 1
WHERE this.place <= 3
