WITH lives AS (
    SELECT genre, coalesce(end_year < 2024, false) AS ended, (if(ended, end_year, 2024) - debut_year)::INT AS age
    FROM current_groups
    WHERE debut_year <= 2024 AND (end_year IS NULL OR end_year >= debut_year)
),
ages AS (
    SELECT genre, age AS age_years,
           (SELECT count(*) FROM lives other WHERE other.genre = lives.genre AND other.age >= lives.age)
               AS n_at_risk,
           count(*) FILTER (ended) AS n_ended, count(*) FILTER (NOT ended) AS n_censored
    FROM lives
    GROUP BY genre, age
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY genre ORDER BY age_years) AS survival FROM ages
