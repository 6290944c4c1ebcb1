-- fct_order_lines: reference result in DuckDB SQL over the source tables.
WITH ord_staged AS (
    SELECT md5(coalesce(nullif(replace(upper(trim(CAST(o_orderkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS order_pk,
           md5(coalesce(nullif(replace(upper(trim(CAST(o_custkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS customer_pk,
           md5(upper(md5(coalesce(nullif(replace(upper(trim(CAST(o_orderkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅'))) || '|' || upper(md5(coalesce(nullif(replace(upper(trim(CAST(o_custkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅'))) || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS link_customer_order_pk,
           o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment,
           src_system AS record_source, CAST(timezone('UTC', extracted_at) AS DATE) AS load_date, extracted_at, landed_at,
           md5(coalesce(nullif(replace(upper(trim(CAST(o_orderdate AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(o_orderpriority AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(o_shippriority AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(o_clerk AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(o_totalprice AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(o_comment AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff_details,
           md5(coalesce(nullif(replace(upper(trim(CAST(o_orderstatus AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff_status
    FROM (SELECT *, row_number() OVER (PARTITION BY o_orderkey, extracted_at ORDER BY landed_at) AS rn
          FROM order_extract) WHERE rn = 1
),
line_staged AS (
    SELECT md5(coalesce(nullif(replace(upper(trim(CAST(l_partkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS part_pk, l_partkey AS part_id, l_orderkey AS order_id,
           l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
           l_shipdate, src_system AS record_source, CAST(timezone('UTC', extracted_at) AS DATE) AS load_date, extracted_at, landed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber, extracted_at ORDER BY landed_at) AS rn
          FROM order_line_extract) WHERE rn = 1
),
keyed AS (
    SELECT *, md5(coalesce(nullif(replace(upper(trim(CAST(order_id AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(record_source AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS order_pk
    FROM line_staged
)
SELECT l.order_pk, l.l_linenumber AS line_number, l.part_pk, l.part_id, o.customer_pk, o.order_date,
       l.l_quantity AS quantity, l.l_extendedprice AS extended_price, l.l_discount AS discount,
       CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(26,4)) AS net_price
FROM (SELECT order_pk, l_linenumber, max(extracted_at) AS newest FROM keyed GROUP BY ALL) k
JOIN keyed l ON l.order_pk = k.order_pk AND l.l_linenumber = k.l_linenumber AND l.extracted_at = k.newest
LEFT JOIN (SELECT order_pk, arg_max(customer_pk, extracted_at) AS customer_pk,
                  arg_max_null(order_date, extracted_at) AS order_date FROM ord_staged GROUP BY order_pk) o
  ON o.order_pk = l.order_pk
