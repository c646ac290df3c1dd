SELECT artist_nf AS artist, sum(n)::BIGINT AS n_videos, count(*) AS n_spellings,
       first(spelling ORDER BY n DESC, spelling) AS usual_spelling
FROM (SELECT artist_nf, artist AS spelling, count(*) AS n FROM silver_video_records GROUP BY ALL)
WHERE artist_nf IS NOT NULL
GROUP BY artist_nf
