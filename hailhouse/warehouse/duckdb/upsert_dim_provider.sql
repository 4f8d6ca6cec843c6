SELECT row_number() OVER (ORDER BY first_delivery_id NULLS FIRST, hvfhs_license_num) AS provider_id,
    hvfhs_license_num, coalesce(known_name, 'Unknown') AS provider_name, first_delivery_id
FROM (
    SELECT hvfhs_license_num, if(count(*) = count(delivery_id), min(delivery_id), NULL) AS first_delivery_id
    FROM all_clean
    WHERE source_table <> 'trip_archive' AND hvfhs_license_num IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN provider_names USING (hvfhs_license_num)
