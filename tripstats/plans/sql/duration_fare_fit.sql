SELECT count(*) AS n, regr_intercept(total_amount - tip, duration_min) AS intercept,
       regr_slope(total_amount - tip, duration_min) AS slope, regr_r2(total_amount - tip, duration_min) AS r2
FROM t
