SELECT r.route_rank, r.pickup_colombo_id, r.dropoff_colombo_id, r.trips, p.zone_name AS pickup_name,
       d.zone_name AS dropoff_name, NOT d.in_city AS outside_city
FROM top r LEFT JOIN colombo_zones p ON p.zone_id = r.pickup_colombo_id
LEFT JOIN colombo_zones d ON d.zone_id = r.dropoff_colombo_id
