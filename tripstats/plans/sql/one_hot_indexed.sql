WITH long AS (
  UNPIVOT (SELECT trip_id, is_train, CAST(pickup_colombo_id AS VARCHAR) AS pickup_colombo_id,
                  CAST(dropoff_colombo_id AS VARCHAR) AS dropoff_colombo_id, CAST(day_number AS VARCHAR) AS day_number FROM nb)
  ON pickup_colombo_id, dropoff_colombo_id, day_number INTO NAME column_name VALUE value
), idx AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS i,
         count(*) OVER (PARTITION BY column_name) AS size
  FROM long WHERE is_train AND value IS NOT NULL GROUP BY column_name, value
), sizes AS (SELECT DISTINCT column_name, size FROM idx)
SELECT l.trip_id, l.column_name, CAST(s.size AS INTEGER) AS size, CAST(i.i AS INTEGER) AS slot
FROM long l JOIN sizes s USING (column_name) LEFT JOIN idx i ON i.column_name = l.column_name AND i.value = l.value
