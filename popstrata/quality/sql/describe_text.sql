WITH frequencies AS (
    SELECT dataset, column_name, value, count(*) AS n FROM bronze_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT dataset, column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(value) AS n_unique,
       first(value ORDER BY n DESC, value DESC) AS top_value, max(n) AS top_count
FROM typed_columns LEFT JOIN frequencies USING (dataset, column_name)
WHERE data_type = 'string'
GROUP BY ALL
