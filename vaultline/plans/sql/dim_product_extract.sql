-- dim_product_extract: reference result in DuckDB SQL over the source tables.
WITH line_staged AS (
    SELECT md5(coalesce(nullif(replace(upper(trim(CAST(l_partkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS part_pk, l_partkey AS part_id, l_orderkey AS order_id,
           l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
           l_shipdate, src_system AS record_source, CAST(timezone('UTC', extracted_at) AS DATE) AS load_date, extracted_at, landed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber, extracted_at ORDER BY landed_at) AS rn
          FROM order_line_extract) WHERE rn = 1
),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, l_linenumber ORDER BY extracted_at DESC, landed_at) AS r FROM line_staged) WHERE r = 1)
SELECT part_id, min(l_extendedprice) AS min_price, max(l_extendedprice) AS max_price,
       CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_price
FROM cur GROUP BY part_id
