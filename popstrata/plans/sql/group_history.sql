WITH instants AS (
    SELECT *, trim(lower(name), (FROM blanks)) AS nom_du_groupe
    FROM bronze_groups
    WHERE name IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY genre, nom_du_groupe, loaded_at)
),
starts AS (
    FROM instants
    WINDOW w AS (PARTITION BY genre, nom_du_groupe ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1
         OR company IS DISTINCT FROM lag(company) OVER w
         OR members IS DISTINCT FROM lag(members) OVER w
         OR end_year IS DISTINCT FROM lag(end_year) OVER w
)
SELECT genre, nom_du_groupe, (row_number() OVER w)::INT AS version_no, company, members, end_year,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY genre, nom_du_groupe ORDER BY loaded_at)
