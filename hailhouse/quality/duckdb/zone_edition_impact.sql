WITH changes AS (
    SELECT location_id,
        coalesce(edition.zone_name, zones.zone_name) AS zone_name, coalesce(edition.borough, zones.borough) AS borough,
        zones.zone_name AS old_zone_name, zones.borough AS old_borough,
        CASE WHEN zones.borough IS NULL THEN 'inserted' WHEN edition.borough IS NULL THEN 'retired' ELSE 'updated' END
            AS action
    FROM zones FULL JOIN file_zones AS edition USING (location_id)
    WHERE zones.zone_name IS DISTINCT FROM edition.zone_name OR zones.borough IS DISTINCT FROM edition.borough
)
SELECT *,
    (SELECT count(*) FROM clean WHERE pu_location_id = location_id) AS pickups,
    (SELECT count(*) FROM clean WHERE do_location_id = location_id) AS dropoffs
FROM changes
