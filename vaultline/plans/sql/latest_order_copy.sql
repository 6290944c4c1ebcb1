-- latest_order_copy: reference result in DuckDB SQL over the source tables.
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY extracted_at DESC, landed_at) AS r
    FROM order_extract ) WHERE r = 1
