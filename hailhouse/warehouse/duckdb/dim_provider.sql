SELECT row_number() OVER (ORDER BY hvfhs_license_num) AS provider_id, hvfhs_license_num,
    coalesce(known_name, 'Unknown') AS provider_name
FROM (SELECT DISTINCT hvfhs_license_num FROM clean WHERE hvfhs_license_num IS NOT NULL)
LEFT JOIN provider_names USING (hvfhs_license_num)
