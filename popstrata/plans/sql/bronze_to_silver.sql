WITH kept AS (
    SELECT 'idols' AS dataset, line_no, true AS is_kept FROM silver_idols
    UNION ALL SELECT dataset, line_no, true FROM silver_groups
    UNION ALL SELECT 'music_videos', line_no, true FROM silver_video_records
)
SELECT dataset,
       count(DISTINCT line_no) AS rows_in,
       count(DISTINCT line_no) FILTER (is_kept IS NULL) AS repeats,
       count(DISTINCT line_no) FILTER (is_kept) AS rows_out,
       count(value) FILTER (is_kept) AS filled_cells,
       count(DISTINCT column_name)::INT AS n_columns
FROM bronze_columns
LEFT JOIN bronze_cells USING (dataset, column_name)
LEFT JOIN kept USING (dataset, line_no)
GROUP BY dataset
