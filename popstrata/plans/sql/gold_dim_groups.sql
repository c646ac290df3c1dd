SELECT genre, id_group, nom_du_groupe, short_name, native_name, debut, company, members, end_year,
       parent_group, fanclub_name, orig_members
FROM dim_groups
