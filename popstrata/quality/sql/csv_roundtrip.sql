SELECT unnest([',', ';']) AS separator, line_no, release_date, artist, song_name, native_name, director,
       video, release_kind, duration_s
FROM silver_video_records
