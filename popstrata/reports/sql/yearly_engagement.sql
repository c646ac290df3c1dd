SELECT release_year, count(*) AS n_videos, count(vues) AS n_with_stats, sum(vues)::BIGINT AS total_vues,
       sum(likes)::BIGINT AS total_likes, total_likes / nullif(total_vues, 0) AS pooled_ratio,
       avg(ratio_engagement) AS mean_ratio
FROM dim_videos
GROUP BY release_year
