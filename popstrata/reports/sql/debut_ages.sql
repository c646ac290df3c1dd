WITH debutants AS (
    SELECT genre, debut_year,
           debut_year - year(try_cast(birth_date AS DATE)) - (debut[6:] < birth_date[6:])::INT AS age
    FROM silver_idols JOIN current_groups ON group_name_nf = nom_du_groupe
    WHERE regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001'
    QUALIFY count(*) OVER (PARTITION BY silver_idols.line_no) = 1
            OR gender IS DISTINCT FROM if(genre = 'Boy Group', 'F', 'M')
)
SELECT genre, debut_year, count(*) AS n_idols, min(age)::INT AS youngest_age, avg(age) AS mean_age,
       count(*) FILTER (age < 18) / count(*) AS minor_share
FROM debutants
WHERE age >= 0
GROUP BY ALL
