SELECT file_id, container, file_name, octet_length(content) AS n_bytes,
       split_part(file_name, '.', 1) AS table_name,
       replace(file_name, '.csv', '_delta') AS delta_name,
       count(*) OVER (PARTITION BY container, table_name) AS n_sharing
FROM stored_files
WHERE container IN ('bronze', 'silver', 'gold') AND ends_with(file_name, '.csv')
