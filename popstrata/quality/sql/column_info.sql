SELECT dataset, column_name, column_no, data_type, count(value) AS n_filled,
       count(line_no) - count(value) AS n_missing
FROM typed_columns LEFT JOIN bronze_cells USING (dataset, column_name)
GROUP BY ALL
