-- order_book_daily: reference result in DuckDB SQL over the source tables.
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
), versions_status AS (
    SELECT order_pk, load_date, hashdiff_status AS hashdiff, upper(trim(order_status, ' ')) AS order_status FROM ord_staged
    QUALIFY row_number() OVER (PARTITION BY order_pk, hashdiff_status ORDER BY load_date, extracted_at) = 1
), versions_details AS (
    SELECT order_pk, load_date, hashdiff_details AS hashdiff, total_price FROM ord_staged
    QUALIFY row_number() OVER (PARTITION BY order_pk, hashdiff_details ORDER BY load_date, extracted_at) = 1
), days AS (
    SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS as_of_date
    FROM versions_status
), status_then AS (
    SELECT as_of_date, order_pk, arg_max(order_status, (load_date, hashdiff)) AS order_status
    FROM days JOIN versions_status ON load_date <= as_of_date GROUP BY ALL
), price_then AS (
    SELECT as_of_date, order_pk, max((load_date, hashdiff, total_price)) AS version
    FROM days JOIN versions_details ON load_date <= as_of_date GROUP BY ALL
)
SELECT as_of_date, order_status, count(*) AS order_count,
       CAST(sum(struct_extract(version, 3)) AS DECIMAL(22,2)) AS order_value
FROM status_then LEFT JOIN price_then USING (as_of_date, order_pk) GROUP BY ALL
