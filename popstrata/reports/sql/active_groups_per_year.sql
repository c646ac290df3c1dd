WITH lives AS (FROM current_groups WHERE debut_year <= 2024 AND (end_year IS NULL OR end_year >= debut_year)),
years AS (SELECT genre, unnest(generate_series(min(debut_year), 2024))::INT AS calendar_year FROM lives GROUP BY 1)
SELECT genre, calendar_year,
       count(*) FILTER (debut_year = calendar_year) AS n_debuts,
       count(*) FILTER (calendar_year BETWEEN debut_year AND coalesce(end_year, 2024)) AS n_active,
       count(*) FILTER (end_year = calendar_year) AS n_ending,
       (n_active - n_ending) / nullif(n_active, 0) AS carry_on_rate
FROM years JOIN lives USING (genre)
GROUP BY genre, calendar_year
