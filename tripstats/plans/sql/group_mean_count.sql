SELECT 'is_male' AS grouping, CAST(gender IS NOT DISTINCT FROM 'M' AS INTEGER) AS value,
       count(*) AS trips, avg(total_amount) AS mean_amount
FROM t GROUP BY 2
UNION ALL
SELECT 'is_weekend', CAST(dayofweek(trip_date) IN (0, 6) AS INTEGER), count(*), avg(total_amount)
FROM t GROUP BY 2
