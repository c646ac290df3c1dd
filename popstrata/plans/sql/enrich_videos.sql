SELECT line_no, artist, video, video_key, vues AS views, likes, comments FROM dim_videos
