SELECT trip_id, cab_driver_id,
       CAST(gender IS NOT DISTINCT FROM 'M' AS INTEGER) AS is_male,
       CAST(pickup_time IS NOT DISTINCT FROM 'Day' AS INTEGER) AS is_day,
       pickup_colombo_id, dropoff_colombo_id, n_passengers, trip_date,
       CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_number, duration_min, tip,
       total_amount - tip AS fare
FROM t
