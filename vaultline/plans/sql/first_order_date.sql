-- first_order_date: reference result in DuckDB SQL over the source tables.
SELECT c.c_custkey, coalesce(min(o.o_orderdate), DATE '1900-01-01') AS first_order_date
FROM (SELECT DISTINCT c_custkey FROM cust_extract) c LEFT JOIN order_extract o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey
