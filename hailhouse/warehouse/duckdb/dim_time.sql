SELECT hour AS time_id, *, (SELECT count(*) FROM trips WHERE hour(pickup_datetime) = hours.hour) AS pickups FROM hours
