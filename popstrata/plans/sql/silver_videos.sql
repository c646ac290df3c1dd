SELECT kept.* EXCLUDE (loaded_at), n_copies
FROM bronze_videos kept
JOIN (
    SELECT min(line_no) AS line_no, count(*) AS n_copies, * EXCLUDE (line_no, loaded_at)
    FROM bronze_videos
    GROUP BY ALL
) USING (line_no)
