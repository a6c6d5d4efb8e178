-- Trips tagged with 'Overall' and with their gender-by-shift segment.
SELECT *, 'Overall' AS segment FROM t
UNION ALL
SELECT *, CASE WHEN gender IS NOT DISTINCT FROM 'M' THEN 'Male' ELSE 'Female' END || ' ' ||
          CASE WHEN pickup_time IS NOT DISTINCT FROM 'Day' THEN 'Day' ELSE 'Night' END FROM t
