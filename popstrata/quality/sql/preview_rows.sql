SELECT (row_number() OVER (ORDER BY line_no))::INT AS row_no, * EXCLUDE loaded_at
FROM bronze_videos
QUALIFY row_no <= 5
