-- check_unique: reference result in DuckDB SQL over the source tables.
SELECT o_orderkey AS value, count(*) AS n FROM order_extract WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
