SELECT location_id,
    coalesce(file.zone_name, old.zone_name) AS zone_name, coalesce(file.borough, old.borough) AS borough,
    old.zone_name AS old_zone_name, old.borough AS old_borough,
    CASE WHEN old.location_id IS NULL THEN 'inserted'
        WHEN file.location_id IS NULL THEN 'retired'
        WHEN (file.zone_name, file.borough) = (old.zone_name, old.borough) THEN 'unchanged'
        ELSE 'updated' END AS action
FROM zones AS old FULL JOIN file_zones AS file USING (location_id)
