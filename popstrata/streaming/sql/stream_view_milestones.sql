SELECT video_key, milestone, fetched_at AS reached_at, views
FROM readings
JOIN unnest([1000000, 10000000, 100000000, 1000000000]::BIGINT[]) AS milestones(milestone) ON views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_key, milestone ORDER BY fetched_at, response_id) = 1
