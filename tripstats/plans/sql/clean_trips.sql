-- The clean trip table: latest export per trip_id, valid rows only, drop-off rounded half to even.
SELECT trip_id, cab_driver_id, gender, pickup_colombo_id,
       CAST(round_even(dropoff_colombo_id, 0) AS INTEGER) AS dropoff_colombo_id,
       n_passengers, trip_date, pickup_time, duration_min, tip, total_amount, export_ts
FROM (SELECT * FROM cab_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_ts DESC) = 1)
WHERE trip_date IS NOT NULL
  AND pickup_colombo_id BETWEEN 1 AND 15
  AND round_even(dropoff_colombo_id, 0) BETWEEN 0 AND 15
  AND n_passengers >= 1 AND duration_min >= 1 AND tip >= 0
  AND total_amount > 0 AND total_amount >= tip
