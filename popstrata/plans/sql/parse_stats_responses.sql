SELECT response_id, video_key, fetched_at, usable, views, likes, comments FROM calls
