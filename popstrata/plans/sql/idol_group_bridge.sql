WITH performers AS (
    SELECT row_number() OVER (ORDER BY line_no) AS id_idol, gender, group_name_nf AS main_name,
           trim(lower(other_group), (FROM blanks)) AS second_name
    FROM silver_idols
),
named AS (
    SELECT id_idol, gender, 'main' AS membership, main_name AS nom_du_groupe FROM performers
    UNION ALL
    SELECT id_idol, gender, 'second', second_name FROM performers WHERE second_name IS DISTINCT FROM main_name
)
SELECT id_idol, membership, genre, id_group, nom_du_groupe
FROM named JOIN current_groups USING (nom_du_groupe)
QUALIFY count(*) OVER (PARTITION BY id_idol, membership) = 1
        OR gender IS DISTINCT FROM if(genre = 'Boy Group', 'F', 'M')
