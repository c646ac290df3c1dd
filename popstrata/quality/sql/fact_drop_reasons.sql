WITH judged AS (
    SELECT r.line_no, n_facts,
           CASE WHEN v.line_no IS NULL THEN 'repeat'
                WHEN r.video_key IS NULL THEN 'no_key'
                WHEN c.usable IS NULL THEN 'no_response'
                WHEN NOT c.usable THEN 'unusable_response'
                WHEN c.views = 0 THEN 'zero_views'
                WHEN n_facts IS NULL THEN 'no_group'
                ELSE 'kept' END AS outcome
    FROM video_records r
    LEFT JOIN silver_video_records v ON v.line_no = r.line_no
    LEFT JOIN latest_calls c ON c.video_key = r.video_key
    LEFT JOIN (SELECT line_no, count(*) AS n_facts FROM fact_pairs GROUP BY 1) f ON f.line_no = r.line_no
)
SELECT outcome, count(line_no) AS n_records, coalesce(sum(n_facts), 0)::BIGINT AS n_fact_rows
FROM unnest(['repeat', 'no_key', 'no_response', 'unusable_response', 'zero_views', 'no_group', 'kept'])
    AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
