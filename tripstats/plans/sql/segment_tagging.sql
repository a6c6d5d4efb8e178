SELECT trip_id, 'Overall' AS segment FROM t
UNION ALL
SELECT trip_id,
       CASE WHEN gender IS NOT DISTINCT FROM 'M' THEN 'Male' ELSE 'Female' END || ' ' ||
       CASE WHEN pickup_time IS NOT DISTINCT FROM 'Day' THEN 'Day' ELSE 'Night' END AS segment
FROM t
