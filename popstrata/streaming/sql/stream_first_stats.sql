SELECT line_no, v.video_key, response_id, views,
       (epoch_us(fetched_at) - epoch_us(loaded_at)) // 1000000 AS wait_seconds
FROM video_records v
LEFT JOIN readings r
    ON r.video_key = v.video_key AND fetched_at BETWEEN loaded_at AND loaded_at + INTERVAL 24 HOUR
WHERE v.video_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY fetched_at, response_id) = 1
