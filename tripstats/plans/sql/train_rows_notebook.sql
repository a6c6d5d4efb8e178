-- Clean trips with the day number, first floor(0.7 n) by (trip_date, trip_id) marked as training rows.
SELECT *, CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_number,
       row_number() OVER (ORDER BY trip_date, trip_id) <= floor(CAST(count(*) OVER () AS DOUBLE) * 0.7) AS is_train
FROM t
