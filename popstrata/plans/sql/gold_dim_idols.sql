SELECT row_number() OVER (ORDER BY line_no) AS id_idol, stage_name AS nom_idol, full_name, native_name,
       birth_date, group_name, other_group, country, birthplace, gender, height_cm
FROM silver_idols
