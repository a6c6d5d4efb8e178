SELECT pickup_colombo_id, total_amount, count(*) AS count FROM t GROUP BY 1, 2
