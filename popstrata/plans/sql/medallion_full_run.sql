SELECT layer, table_name, n_rows, total_views FROM layer_contents
