WITH records AS (
    SELECT dataset, line_no, list(if(value = '-0.0' AND data_type = 'double', '0.0', value) ORDER BY column_no) AS cells
    FROM bronze_cells JOIN typed_columns USING (dataset, column_name)
    GROUP BY ALL
),
repeats AS (
    SELECT dataset, line_no, min(line_no) OVER (PARTITION BY dataset, cells) AS first_line_no
    FROM records
    QUALIFY line_no > first_line_no
)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY line_no))::INT AS example_no,
       line_no, first_line_no, count(*) OVER (PARTITION BY dataset) AS total_repeats
FROM repeats
QUALIFY example_no <= 5
