-- schema_sync: reference result in DuckDB SQL over the source tables.
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk,
       o_shippriority, CAST(NULL AS VARCHAR) AS o_comment, src_system, extracted_at, landed_at
FROM order_extract WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
UNION ALL
SELECT * FROM order_extract WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
