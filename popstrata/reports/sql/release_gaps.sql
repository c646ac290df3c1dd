WITH gaps AS (
    SELECT artist_nf, released, lead(released) OVER (PARTITION BY artist_nf ORDER BY released) - released AS gap
    FROM (SELECT DISTINCT artist_nf, released FROM video_records)
    WHERE artist_nf IS NOT NULL AND released IS NOT NULL
    QUALIFY gap IS NOT NULL
)
SELECT artist_nf AS artist, count(*) + 1 AS n_release_days, median(gap::DOUBLE) AS median_gap,
       max(gap)::INT AS longest_gap, first(released ORDER BY gap DESC, released) AS longest_gap_from
FROM gaps
GROUP BY artist_nf
