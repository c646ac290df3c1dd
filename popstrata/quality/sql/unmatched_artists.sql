WITH artists AS (
    SELECT artist_nf AS artist, count(*) AS n_videos, coalesce(sum(vues), 0)::BIGINT AS total_vues,
           (SELECT count(*) FROM silver_idols WHERE stage_name_nf = artist_nf) AS n_idols
    FROM dim_videos ANTI JOIN dim_groups ON artist_nf = nom_du_groupe
    WHERE artist_nf IS NOT NULL
    GROUP BY artist_nf
)
SELECT *, CASE WHEN n_idols > 0 THEN 'soloist'
               WHEN contains(artist, ' & ') THEN 'joint_credit'
               ELSE 'unknown' END AS likely_cause
FROM artists
