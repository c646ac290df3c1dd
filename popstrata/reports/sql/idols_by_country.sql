SELECT country_nf AS country, count(*) AS n_idols, count(*) FILTER (gender = 'F') AS n_female,
       count(*) FILTER (gender = 'M') AS n_male, count(DISTINCT group_name_nf) AS n_groups,
       count(*) / sum(count(*)) OVER () AS idol_share
FROM silver_idols
GROUP BY country_nf
