WITH v AS (SELECT DISTINCT ON (trip_id, export_ts) * FROM cab_trips)
SELECT trip_id, cab_driver_id, gender, pickup_colombo_id, dropoff_colombo_id, n_passengers, trip_date, pickup_time, duration_min, tip, total_amount, export_ts,
       row_number() OVER w AS version, lead(export_ts) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
         CASE WHEN cab_driver_id IS DISTINCT FROM lag(cab_driver_id) OVER w THEN 'cab_driver_id' END,
         CASE WHEN gender IS DISTINCT FROM lag(gender) OVER w THEN 'gender' END,
         CASE WHEN pickup_colombo_id IS DISTINCT FROM lag(pickup_colombo_id) OVER w THEN 'pickup_colombo_id' END,
         CASE WHEN dropoff_colombo_id IS DISTINCT FROM lag(dropoff_colombo_id) OVER w THEN 'dropoff_colombo_id' END,
         CASE WHEN n_passengers IS DISTINCT FROM lag(n_passengers) OVER w THEN 'n_passengers' END,
         CASE WHEN trip_date IS DISTINCT FROM lag(trip_date) OVER w THEN 'trip_date' END,
         CASE WHEN pickup_time IS DISTINCT FROM lag(pickup_time) OVER w THEN 'pickup_time' END,
         CASE WHEN duration_min IS DISTINCT FROM lag(duration_min) OVER w THEN 'duration_min' END,
         CASE WHEN tip IS DISTINCT FROM lag(tip) OVER w THEN 'tip' END,
         CASE WHEN total_amount IS DISTINCT FROM lag(total_amount) OVER w THEN 'total_amount' END], lambda x: x IS NOT NULL) END AS changed
FROM v WINDOW w AS (PARTITION BY trip_id ORDER BY export_ts)
