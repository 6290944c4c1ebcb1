-- fct_orders: reference result in DuckDB SQL over the source tables.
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
link AS (SELECT link_customer_order_pk, order_pk, customer_pk, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY link_customer_order_pk ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM ord_staged) WHERE rn2 = 1), det AS (SELECT order_pk, order_date, order_priority, ship_priority, clerk, total_price, order_comment, load_date, record_source, hashdiff_details AS hashdiff FROM (
    SELECT *, row_number() OVER (PARTITION BY order_pk, hashdiff_details ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM ord_staged) WHERE rn2 = 1), sta AS (SELECT order_pk, order_status, load_date, record_source, hashdiff_status AS hashdiff FROM (
    SELECT *, row_number() OVER (PARTITION BY order_pk, hashdiff_status ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM ord_staged) WHERE rn2 = 1)
SELECT l.order_pk, l.customer_pk, d.order_date, d.total_price, s.order_status
FROM link l JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_pk ORDER BY load_date DESC, hashdiff DESC) AS r FROM det) WHERE r = 1) d ON d.order_pk = l.order_pk LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_pk ORDER BY load_date DESC, hashdiff DESC) AS r FROM sta) WHERE r = 1) s ON s.order_pk = l.order_pk
