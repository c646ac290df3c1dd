WITH signed AS (
    SELECT trim(lower(company), (FROM blanks)) AS company, nom_du_groupe, end_year
    FROM current_groups
    WHERE company IS NOT NULL
),
companies AS (
    SELECT company, count(*) AS n_groups, count(*) FILTER (coalesce(end_year, 2024) >= 2024) AS n_active
    FROM signed
    GROUP BY company
),
videos AS (SELECT DISTINCT company, id_video, vues FROM signed JOIN named_facts USING (nom_du_groupe))
SELECT company, n_groups, n_active, count(id_video) AS n_videos, coalesce(sum(vues), 0)::BIGINT AS total_vues,
       rank() OVER (ORDER BY total_vues DESC) AS place
FROM companies LEFT JOIN videos USING (company)
GROUP BY company, n_groups, n_active
