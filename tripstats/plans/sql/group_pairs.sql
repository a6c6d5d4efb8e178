WITH sizes AS (SELECT segment, pickup_colombo_id AS g, count(*) AS n FROM s GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT a.segment, a.g AS g1, b.g AS g2, a.n AS n1, b.n AS n2
FROM sizes a JOIN sizes b ON a.segment = b.segment AND a.g < b.g
