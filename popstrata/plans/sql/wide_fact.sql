SELECT id_video, genre, id_group, artist_nf AS artist, nom_du_groupe, native_name AS native_name_x,
       group_native_name AS native_name_y, company, release_year, release_kind, vues, likes, comments,
       ratio_engagement
FROM fact_pairs
