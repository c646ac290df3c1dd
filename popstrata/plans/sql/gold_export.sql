WITH ending AS (SELECT if(bool_or(vues IS NULL), ',0', '') FROM dim_videos)
SELECT 'dimension_videos' AS table_name, id_video,
       coalesce(vues || (FROM ending), 'nan') AS vues,
       coalesce(likes || (FROM ending), 'nan') AS likes,
       coalesce(comments || (FROM ending), 'nan') AS comments,
       coalesce(replace(ratio_engagement::TEXT, '.', ','), 'nan') AS ratio_engagement
FROM dim_videos
UNION ALL
SELECT 'table_faits', id_video, vues || (FROM ending), likes || (FROM ending), NULL,
       replace(ratio_engagement::TEXT, '.', ',')
FROM fact_pairs
