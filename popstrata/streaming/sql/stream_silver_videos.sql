SELECT release_date, artist, song_name, native_name, director, video, release_kind, duration_s + 0.0 AS duration_s
FROM silver_video_records
