SELECT line_no,
       CASE WHEN video IS NULL THEN 'missing'
            WHEN contains(video, 'tube.example') THEN 'long'
            WHEN contains(video, 'tb.example') THEN 'short'
            ELSE 'other' END AS link_form,
       video_key,
       nullif(regexp_split_to_array(video_key, '[&?#]')[1], '') AS clean_key
FROM video_records
