WITH numbered AS (
  SELECT trip_id, trip_date, row_number() OVER (ORDER BY trip_date, trip_id) AS position, count(*) OVER () AS n FROM t
)
SELECT trip_id, trip_date,
       CASE WHEN position <= floor(CAST(n AS DOUBLE) * 0.7) THEN 'train' ELSE 'test' END AS part
FROM numbered
