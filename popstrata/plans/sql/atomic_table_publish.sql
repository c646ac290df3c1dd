WITH shown(publication, is_early) AS (VALUES (1, true), (2, false), (3, false), (4, true), (4, false))
SELECT publication, count(line_no) AS n_rows, count(DISTINCT stage_name) AS n_names,
       max(loaded_at) AS last_loaded_at
FROM shown LEFT JOIN silver_idols ON is_early = (loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')
GROUP BY publication
