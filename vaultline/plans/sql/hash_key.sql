-- hash_key: reference result in DuckDB SQL over the source tables.
SELECT o_orderkey, o_custkey, src_system, order_pk, customer_pk,
       md5(upper(order_pk) || '|' || upper(customer_pk) || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS link_customer_order_pk
FROM (SELECT o_orderkey, o_custkey, src_system, md5(coalesce(nullif(replace(upper(trim(CAST(o_orderkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS order_pk,
             md5(coalesce(nullif(replace(upper(trim(CAST(o_custkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS customer_pk
      FROM (SELECT DISTINCT o_orderkey, o_custkey, src_system FROM order_extract))
