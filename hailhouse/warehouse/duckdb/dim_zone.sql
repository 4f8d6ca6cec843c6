SELECT location_id, NULL::VARCHAR AS zone_code, zone_name, borough FROM zones
