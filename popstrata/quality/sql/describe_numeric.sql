WITH numbers AS (
    SELECT dataset, column_name, if(isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS x
    FROM typed_columns LEFT JOIN bronze_cells USING (dataset, column_name)
    WHERE data_type <> 'string'
)
SELECT dataset, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numbers
GROUP BY ALL
