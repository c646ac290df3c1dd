WITH stated AS (
    SELECT nom_du_groupe, sum(members)::BIGINT AS stated_members, true AS is_known FROM current_groups GROUP BY 1
),
listed AS (
    SELECT group_name_nf AS nom_du_groupe, count(*) AS n FROM silver_idols WHERE group_name IS NOT NULL GROUP BY 1
)
SELECT nom_du_groupe, stated_members, coalesce(n, 0) AS listed_idols,
       CASE WHEN is_known IS NULL THEN 'unknown_group'
            WHEN n IS NULL THEN 'no_idols'
            WHEN stated_members IS NULL THEN 'size_missing'
            WHEN n < stated_members THEN 'too_few'
            WHEN n > stated_members THEN 'too_many'
            ELSE 'agrees' END AS finding
FROM stated FULL JOIN listed USING (nom_du_groupe)
