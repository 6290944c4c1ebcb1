-- schema_ignore: reference result in DuckDB SQL over the source tables.
SELECT * EXCLUDE (o_comment) FROM order_extract WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
