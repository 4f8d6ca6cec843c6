SELECT * EXCLUDE (source_table, dataset, delivered_at),
    CASE count(delivery_id) OVER trip WHEN 0 THEN 'kept' WHEN count(*) OVER trip THEN 'inserted'
        ELSE 'matched' END AS action
FROM all_staged
WHERE source_table <> 'trip_archive'
WINDOW trip AS (
    PARTITION BY hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
)
QUALIFY 1 = row_number() OVER (
    trip ORDER BY delivery_id DESC, tips DESC, originating_base_num DESC, request_datetime DESC,
    on_scene_datetime DESC, trip_miles DESC, trip_time DESC, base_passenger_fare DESC, tolls DESC, bcf DESC,
    sales_tax DESC, congestion_surcharge DESC, airport_fee DESC, driver_pay DESC, shared_request_flag DESC,
    shared_match_flag DESC, access_a_ride_flag DESC, wav_request_flag DESC, wav_match_flag DESC,
    cbd_congestion_fee DESC
)
