-- The layers, derived from the source tables. Columns that end in _nf are names in normal form.
WITH marks AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']
),
blanks AS (
    SELECT string_agg(chr(code::INT), '')
    FROM unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                || [8232, 8233, 8239, 8287, 12288]) AS codes(code)
),

-- Bronze: every record, with missing values as null. NaN is one too, as its text is a mark.
bronze_idols AS (
    SELECT if(list_contains((FROM marks), COLUMNS(*)::TEXT), NULL, COLUMNS(*)) FROM idols
),
bronze_videos AS (
    SELECT if(list_contains((FROM marks), COLUMNS(*)::TEXT), NULL, COLUMNS(*)) FROM music_videos
),
bronze_groups AS (
    SELECT if(list_contains((FROM marks), COLUMNS(*)::TEXT), NULL, COLUMNS(*))
    FROM (
        SELECT 'boy_groups' AS dataset, 'Boy Group' AS genre, * FROM boy_groups
        UNION ALL BY NAME
        SELECT 'girl_groups' AS dataset, 'Girl Group' AS genre, * FROM girl_groups
    )
),
video_records AS (
    SELECT *,
           trim(lower(artist), (FROM blanks)) AS artist_nf,
           nullif(CASE WHEN contains(video, 'tube.example') THEN string_split(video, 'v=')[-1]
                       WHEN contains(video, 'tb.example') THEN string_split(video, '/')[-1] END, '') AS video_key,
           if(regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001',
              try_cast(release_date AS DATE), NULL) AS released,
           year(released)::INT AS release_year
    FROM bronze_videos
),
bronze_cells AS (
    SELECT dataset, line_no, column_name, if(list_contains((FROM marks), value), NULL, value) AS value
    FROM (
        SELECT 'idols' AS dataset, * FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, loaded_at))::TEXT FROM idols)
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
        UNION ALL
        SELECT 'boy_groups', * FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, loaded_at))::TEXT FROM boy_groups)
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
        UNION ALL
        SELECT 'girl_groups', * FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, loaded_at))::TEXT FROM girl_groups)
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
        UNION ALL
        SELECT 'music_videos', * FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, loaded_at))::TEXT FROM music_videos)
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    )
),
bronze_columns AS (
    SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
    FROM (VALUES
        ('idols', ['stage_name', 'full_name', 'native_name', 'birth_date', 'group_name', 'other_group',
                   'country', 'birthplace', 'gender', 'height_cm']),
        ('boy_groups', ['name', 'short_name', 'native_name', 'debut', 'company', 'members', 'end_year',
                        'parent_group', 'fanclub_name']),
        ('girl_groups', ['name', 'short_name', 'native_name', 'debut', 'company', 'members', 'end_year',
                         'parent_group', 'orig_members']),
        ('music_videos', ['release_date', 'artist', 'song_name', 'native_name', 'director', 'video',
                          'release_kind', 'duration_s'])
    ) AS listed(dataset, names)
),
typed_columns AS (
    SELECT *, CASE WHEN column_name IN ('members', 'end_year', 'orig_members') THEN 'bigint'
                   WHEN column_name IN ('height_cm', 'duration_s') THEN 'double'
                   ELSE 'string' END AS data_type
    FROM bronze_columns
),

-- Silver: the first copy of each record.
silver_idols AS (
    SELECT *,
           trim(lower(stage_name), (FROM blanks)) AS stage_name_nf,
           trim(lower(group_name), (FROM blanks)) AS group_name_nf,
           trim(lower(country), (FROM blanks)) AS country_nf
    FROM bronze_idols
    SEMI JOIN (SELECT min(line_no) AS line_no, * EXCLUDE (line_no, loaded_at) FROM bronze_idols GROUP BY ALL)
        USING (line_no)
),
silver_groups AS (
    FROM bronze_groups
    SEMI JOIN (SELECT min(line_no) AS line_no, * EXCLUDE (line_no, loaded_at) FROM bronze_groups GROUP BY ALL)
        USING (genre, line_no)
),
silver_video_records AS (
    FROM video_records
    SEMI JOIN (SELECT min(line_no) AS line_no, * EXCLUDE (line_no, loaded_at) FROM bronze_videos GROUP BY ALL)
        USING (line_no)
),

-- Each call to the statistics service once.
call_statistics AS (
    SELECT DISTINCT response_id, video_key, fetched_at, landed_at, http_status,
           json_extract(if(json_valid(body), body, NULL), '$.items[0].statistics') AS statistics
    FROM stats_responses
),
calls AS (
    SELECT * EXCLUDE (statistics, counts),
           make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
           coalesce(http_status = 200 AND json_type(statistics) = 'OBJECT'
                    AND list_bool_and([regexp_full_match(text, '\d{1,15}|"\d{1,15}"') FOR text IN counts]),
                    false) AS usable,
           if(usable, trim(counts[1], '"'), NULL)::BIGINT AS views,
           if(usable, trim(counts[2], '"'), NULL)::BIGINT AS likes,
           if(usable, trim(counts[3], '"'), NULL)::BIGINT AS comments
    FROM (
        SELECT *, [coalesce(json_extract(statistics, path)::TEXT, '0')
                   FOR path IN ['$.viewCount', '$.likeCount', '$.commentCount']] AS counts
        FROM call_statistics
    )
),
latest_calls AS (
    FROM calls QUALIFY row_number() OVER (PARTITION BY video_key ORDER BY fetched_at DESC, response_id DESC) = 1
),
readings AS (
    FROM calls WHERE usable
),
latest_readings AS (
    FROM readings QUALIFY row_number() OVER (PARTITION BY video_key ORDER BY fetched_at DESC, response_id DESC) = 1
),

-- Gold.
dim_groups AS (
    SELECT *,
           row_number() OVER (PARTITION BY genre ORDER BY line_no) AS id_group,
           trim(lower(name), (FROM blanks)) AS nom_du_groupe,
           year(if(regexp_full_match(debut, '\d{4}-\d\d-\d\d') AND debut >= '0001',
                   try_cast(debut AS DATE), NULL))::INT AS debut_year
    FROM silver_groups
),
current_groups AS (
    FROM dim_groups
    WHERE nom_du_groupe IS NOT NULL
    QUALIFY id_group = max(id_group) OVER (PARTITION BY genre, nom_du_groupe)
),
dim_videos AS (
    SELECT v.*, row_number() OVER (ORDER BY line_no) AS id_video, video AS lien_video,
           views AS vues, likes, comments, if(views > 0, likes / views, NULL) AS ratio_engagement
    FROM silver_video_records v LEFT JOIN latest_calls USING (video_key)
),
fact_pairs AS (
    SELECT v.*, genre, id_group, nom_du_groupe, company, g.native_name AS group_native_name
    FROM dim_videos v JOIN dim_groups g ON artist_nf IS NOT DISTINCT FROM nom_du_groupe
    WHERE ratio_engagement IS NOT NULL
),
named_facts AS (
    SELECT DISTINCT id_video, nom_du_groupe, release_year, vues, likes, ratio_engagement, lien_video
    FROM fact_pairs
    WHERE nom_du_groupe IS NOT NULL
),
layer_contents(layer, table_name, n_rows, total_views) AS (
    SELECT 'silver', 'idols', count(*), NULL::BIGINT FROM silver_idols
    UNION ALL SELECT 'silver', 'boy_groups', count(*), NULL FROM silver_groups WHERE genre = 'Boy Group'
    UNION ALL SELECT 'silver', 'girl_groups', count(*), NULL FROM silver_groups WHERE genre = 'Girl Group'
    UNION ALL SELECT 'silver', 'music_videos', count(*), NULL FROM silver_video_records
    UNION ALL SELECT 'silver', 'music_videos_enriched', count(*), sum(vues)::BIGINT FROM dim_videos
    UNION ALL SELECT 'gold', 'dimension_idols', count(*), NULL FROM silver_idols
    UNION ALL SELECT 'gold', 'dimension_groupes', count(*), NULL FROM dim_groups
    UNION ALL SELECT 'gold', 'dimension_videos', count(*), sum(vues)::BIGINT FROM dim_videos
    UNION ALL SELECT 'gold', 'table_faits', count(*), sum(vues)::BIGINT FROM fact_pairs
)
