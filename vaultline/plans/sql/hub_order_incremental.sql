-- hub_order_incremental: reference result in DuckDB SQL over the source tables.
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
b1 AS (SELECT * FROM ord_staged WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
b2 AS (SELECT * FROM ord_staged WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
stored AS (SELECT order_pk, order_id, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY order_pk ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM b1) WHERE rn2 = 1),
hwm AS (SELECT coalesce(max(load_date), DATE '1900-01-01') AS h FROM stored),
cand AS (SELECT * FROM b2 WHERE load_date > (SELECT h FROM hwm) AND order_pk NOT IN (SELECT order_pk FROM stored))
SELECT order_pk, order_id, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY order_pk ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM cand) WHERE rn2 = 1
