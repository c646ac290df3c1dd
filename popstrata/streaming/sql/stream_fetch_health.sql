SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status <> 200) AS n_http_errors,
       count(*) FILTER (http_status = 200 AND NOT usable) AS n_bad_bodies,
       count(*) FILTER (usable) AS n_usable,
       n_usable < n_calls / 2 AS degraded
FROM calls
GROUP BY hour_start
