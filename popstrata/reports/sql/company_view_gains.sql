WITH days AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY video_key, fetch_day ORDER BY fetched_at DESC, response_id DESC) = 1
),
gains AS (
    SELECT video_key, fetch_day, views - lag(views) OVER (PARTITION BY video_key ORDER BY fetch_day) AS gained
    FROM days
),
records AS (
    SELECT genre, trim(lower(name), (FROM blanks)) AS signed, trim(lower(company), (FROM blanks)) AS company,
           make_timestamp(epoch_us(loaded_at))::DATE AS since, loaded_at, line_no
    FROM bronze_groups
),
signings AS (
    SELECT *, lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY genre, signed ORDER BY loaded_at, line_no) AS until
    FROM records
),
credits AS (
    SELECT DISTINCT video_key, artist_nf, fetch_day, gained, company,
           CASE WHEN signed IS NULL THEN 'not_yet_listed' WHEN company IS NULL THEN 'no_company' ELSE 'signed' END
               AS standing
    FROM (SELECT video_key, artist_nf FROM video_records)
    JOIN gains USING (video_key)
    LEFT JOIN signings ON signed = artist_nf AND since <= fetch_day AND fetch_day < until
    WHERE gained IS NOT NULL AND artist_nf IN (SELECT signed FROM signings)
)
SELECT date_trunc('month', fetch_day)::DATE AS month_start, company, standing,
       count(DISTINCT artist_nf) AS n_groups, sum(gained)::BIGINT AS views_gained
FROM credits
GROUP BY ALL
