WITH timed AS (
    SELECT video_key, fetched_at, http_status IS DISTINCT FROM 200 AS failed,
           time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
           max(fetched_at) FILTER (http_status = 200) OVER (PARTITION BY video_key) AS last_answer
    FROM calls
),
hours AS (
    SELECT hour_start, count(*) FILTER (failed) * 2 > count(*) AS is_down FROM timed GROUP BY hour_start
),
runs AS (
    SELECT *, count(*) FILTER (NOT is_down) OVER (ORDER BY hour_start) AS run_no FROM hours
)
SELECT min(hour_start) AS started_at, max(fetched_at) FILTER (failed) AS last_failure_at,
       count(*) AS n_calls, count(*) FILTER (failed) AS n_failed,
       count(DISTINCT video_key) FILTER (failed) AS n_keys,
       count(DISTINCT video_key) FILTER (failed AND coalesce(last_answer <= fetched_at, true)) AS n_keys_waiting
FROM timed JOIN runs USING (hour_start)
WHERE is_down
GROUP BY run_no
