WITH per_video AS (
    SELECT grouping(release_year) = 1 AS all_years, grouping(genre) = 1 AS all_genres,
           grouping(release_kind) = 1 AS all_kinds, release_year, genre, release_kind, vues, likes
    FROM fact_pairs
    GROUP BY id_video, vues, likes, CUBE (release_year, genre, release_kind)
)
SELECT * EXCLUDE (vues, likes), count(*) AS n_videos, sum(vues)::BIGINT AS total_vues,
       sum(likes)::BIGINT AS total_likes, sum(likes) / sum(vues) AS pooled_ratio
FROM per_video
GROUP BY ALL
