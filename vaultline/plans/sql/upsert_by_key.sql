-- upsert_by_key: reference result in DuckDB SQL over the source tables.
WITH t AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY extracted_at DESC, landed_at) AS r
    FROM order_extract WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE r = 1),
d AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY extracted_at DESC, landed_at) AS r
    FROM order_extract WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE r = 1)
SELECT * FROM t WHERE o_orderkey NOT IN (SELECT o_orderkey FROM d)
UNION ALL SELECT * FROM d
