-- hash_entity: reference result in DuckDB SQL over the source tables.
SELECT c_custkey, src_system, md5(coalesce(nullif(replace(upper(trim(CAST(c_custkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS customer_pk
FROM (SELECT DISTINCT c_custkey, src_system FROM cust_extract)
