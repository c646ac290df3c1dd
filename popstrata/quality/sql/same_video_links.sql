SELECT regexp_split_to_array(video_key, '[&?#]')[1] AS clean_key, count(*) AS n_rows,
       count(DISTINCT video) AS n_links, count(DISTINCT artist_nf) AS n_artists, min(line_no) AS first_line_no
FROM silver_video_records
WHERE clean_key <> ''
GROUP BY clean_key
HAVING n_rows > 1
