WITH arrivals AS (
    SELECT 'idols' AS dataset, line_no, loaded_at FROM idols
    UNION ALL SELECT dataset, line_no, loaded_at FROM bronze_groups
    UNION ALL SELECT 'music_videos', line_no, loaded_at FROM music_videos
),
weeks AS (
    SELECT dataset, column_name, date_trunc('week', make_timestamp(epoch_us(loaded_at)))::DATE AS week_start,
           count(*) AS n_rows, count(*) - count(value) AS n_missing
    FROM bronze_cells JOIN arrivals USING (dataset, line_no)
    GROUP BY ALL
),
compared AS (
    SELECT w.*, sum(e.n_rows) AS earlier_rows, sum(e.n_missing) AS earlier_missing
    FROM weeks w
    LEFT JOIN weeks e ON e.dataset = w.dataset AND e.column_name = w.column_name AND e.week_start < w.week_start
    GROUP BY ALL
),
shares AS (
    SELECT *, n_missing / n_rows AS missing_share, earlier_missing / earlier_rows AS earlier_share,
           (n_missing + earlier_missing) / (n_rows + earlier_rows) AS pooled
    FROM compared
)
SELECT dataset, column_name, week_start, n_rows, missing_share, earlier_share,
       (missing_share - earlier_share)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / n_rows + 1 / earlier_rows)), 0) AS z_score,
       coalesce(abs(z_score) > 4, false) AS drifted
FROM shares
