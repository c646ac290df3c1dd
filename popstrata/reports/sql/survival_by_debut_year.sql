SELECT debut_year, count(*) AS n_groups, count(*) FILTER (coalesce(end_year, 2024) >= 2024) AS n_active,
       n_active / n_groups AS survival_rate
FROM current_groups
GROUP BY debut_year
