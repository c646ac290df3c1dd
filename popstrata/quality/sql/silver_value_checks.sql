WITH verdicts(dataset, check_name, passed) AS (
    SELECT 'idols', 'name_present', coalesce(stage_name_nf, '') <> '' FROM silver_idols
    UNION ALL
    SELECT 'idols', 'date_valid',
           regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001'
           AND try_cast(birth_date AS DATE) IS NOT NULL
    FROM silver_idols WHERE birth_date IS NOT NULL
    UNION ALL
    SELECT dataset, 'name_present', coalesce(nom_du_groupe, '') <> '' FROM dim_groups
    UNION ALL
    SELECT dataset, 'date_valid', debut_year IS NOT NULL FROM dim_groups WHERE debut IS NOT NULL
    UNION ALL
    SELECT dataset, 'end_after_debut', end_year >= debut_year FROM dim_groups
    UNION ALL
    SELECT 'music_videos', 'name_present', coalesce(artist_nf, '') <> '' FROM silver_video_records
    UNION ALL
    SELECT 'music_videos', 'date_valid', released IS NOT NULL
    FROM silver_video_records WHERE release_date IS NOT NULL
    UNION ALL
    SELECT 'music_videos', 'link_has_key', video_key IS NOT NULL FROM silver_video_records
    UNION ALL
    SELECT dataset, unnest(['name_present', 'date_valid'] || further), NULL
    FROM (VALUES ('idols', []), ('boy_groups', ['end_after_debut']), ('girl_groups', ['end_after_debut']),
                 ('music_videos', ['link_has_key'])) AS checks(dataset, further)
)
SELECT dataset, check_name, count(passed) AS n_checked, count(*) FILTER (NOT passed) AS n_failed
FROM verdicts
GROUP BY ALL
