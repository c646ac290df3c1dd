WITH pieces AS (
    SELECT DISTINCT id_video, vues, trim(lower(raw), (FROM blanks)) AS piece
    FROM (
        SELECT id_video, vues, unnest(string_split(artist_nf, ' & ')) AS raw
        FROM dim_videos ANTI JOIN dim_groups ON artist_nf = nom_du_groupe
        WHERE contains(artist_nf, ' & ')
    )
),
partners AS (
    SELECT this.piece, count(DISTINCT other.piece) - 1 AS n_partners
    FROM pieces this JOIN pieces other USING (id_video)
    WHERE this.piece <> '' AND other.piece <> ''
    GROUP BY this.piece
)
SELECT piece AS nom_du_groupe, count(*) AS n_videos, coalesce(sum(vues), 0)::BIGINT AS total_vues, n_partners
FROM pieces JOIN partners USING (piece) SEMI JOIN dim_groups ON piece = dim_groups.nom_du_groupe
GROUP BY piece, n_partners
