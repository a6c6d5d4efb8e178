WITH z AS (SELECT pickup_colombo_id, count(*) AS trips, avg(total_amount) AS mean_amount FROM t GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_amount DESC, pickup_colombo_id) AS INTEGER) AS mean_rank FROM z
