WITH flagged AS (
  SELECT CAST(CAST(gender IS NOT DISTINCT FROM 'M' AS INTEGER) AS VARCHAR) AS is_male,
         CAST(CAST(pickup_time IS NOT DISTINCT FROM 'Day' AS INTEGER) AS VARCHAR) AS is_day,
         CAST(cab_driver_id AS VARCHAR) AS cab_driver_id, CAST(pickup_colombo_id AS VARCHAR) AS pickup_colombo_id,
         CAST(dropoff_colombo_id AS VARCHAR) AS dropoff_colombo_id, dayname(trip_date) AS day_of_week,
         CAST(CAST(dayofweek(trip_date) IN (0, 6) AS INTEGER) AS VARCHAR) AS is_weekend,
         strftime(trip_date, '%Y-%m-%d') AS trip_date
  FROM t
), long AS (
  UNPIVOT flagged ON COLUMNS(*) INTO NAME column_name VALUE value
), counted AS (
  SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value
)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM counted
