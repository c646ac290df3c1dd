WITH placed AS (
    SELECT id_video, release_year, ratio_engagement,
           row_number() OVER (PARTITION BY release_year ORDER BY ratio_engagement)
               = (count(*) OVER (PARTITION BY release_year) + 1) // 2 AS is_median
    FROM dim_videos
    WHERE release_year IS NOT NULL AND vues >= 1000 AND likes > 0
)
SELECT id_video, release_year, ratio_engagement, median_ratio,
       if(ratio_engagement > median_ratio, 'high', 'low') AS direction
FROM placed
JOIN (SELECT release_year, ratio_engagement AS median_ratio FROM placed WHERE is_median) USING (release_year)
WHERE ratio_engagement > 5 * median_ratio OR ratio_engagement < median_ratio / 5
