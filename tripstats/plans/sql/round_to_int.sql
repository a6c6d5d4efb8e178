SELECT trip_id, export_ts, dropoff_colombo_id, CAST(round_even(dropoff_colombo_id, 0) AS INTEGER) AS dropoff_rounded
FROM cab_trips
