-- Clean trips with the day number, all but the last floor(0.3 n) by (trip_date, trip_id) marked as training rows.
SELECT *, CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_number,
       row_number() OVER (ORDER BY trip_date, trip_id)
         <= count(*) OVER () - floor(CAST(count(*) OVER () AS DOUBLE) * 0.3) AS is_train
FROM t
