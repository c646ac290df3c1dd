SELECT id_video, release_date, artist_nf AS artist, song_name, native_name, director, lien_video,
       release_kind, duration_s, vues, likes, comments, ratio_engagement
FROM dim_videos
