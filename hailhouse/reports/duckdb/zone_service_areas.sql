WITH RECURSIVE main AS (
    SELECT pulocationid AS location_id, dolocationid AS main_destination
    FROM listed_trips
    WHERE pulocationid <> dolocationid AND NOT list_has_any([pulocationid, dolocationid], [1, 132, 138])
    GROUP BY pulocationid, dolocationid
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) = 1
), links (here, there) AS (
    SELECT unnest([location_id, main_destination]), unnest([main_destination, location_id]) FROM main
), reached (location_id, here) AS (
    SELECT location_id, location_id FROM zones
    UNION
    SELECT location_id, there FROM reached JOIN links USING (here)
)
SELECT location_id, main_destination, min(here) AS area_id, count(*) AS area_zones
FROM reached LEFT JOIN main USING (location_id)
GROUP BY ALL
