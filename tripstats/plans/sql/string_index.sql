WITH long AS (
  SELECT 'pickup_colombo_id' AS column_name, CAST(pickup_colombo_id AS VARCHAR) AS value FROM nb WHERE is_train
  UNION ALL SELECT 'dropoff_colombo_id', CAST(dropoff_colombo_id AS VARCHAR) FROM nb WHERE is_train
  UNION ALL SELECT 'pickup_time', pickup_time FROM nb WHERE is_train
  UNION ALL SELECT 'day_number', CAST(day_number AS VARCHAR) FROM nb WHERE is_train
), counted AS (
  SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value
)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS idx
FROM counted WHERE value IS NOT NULL
UNION ALL
SELECT column_name, NULL, coalesce(max(count) FILTER (WHERE value IS NULL), 0),
       CAST(count(*) FILTER (WHERE value IS NOT NULL) AS INTEGER)
FROM counted GROUP BY column_name
