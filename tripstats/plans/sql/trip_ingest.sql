SELECT * FROM t
