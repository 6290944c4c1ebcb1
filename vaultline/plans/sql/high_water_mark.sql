-- high_water_mark: reference result in DuckDB SQL over the source tables.
SELECT 'cust_extract' AS table_name, coalesce(max(CAST(timezone('UTC', extracted_at) AS DATE)), DATE '1900-01-01') AS hwm FROM cust_extract
UNION ALL
SELECT 'order_extract' AS table_name, coalesce(max(CAST(timezone('UTC', extracted_at) AS DATE)), DATE '1900-01-01') AS hwm FROM order_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, coalesce(max(CAST(timezone('UTC', extracted_at) AS DATE)), DATE '1900-01-01') AS hwm FROM order_line_extract
