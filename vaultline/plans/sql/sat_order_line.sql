-- sat_order_line: reference result in DuckDB SQL over the source tables.
WITH copies AS (
    SELECT *, md5(coalesce(nullif(replace(upper(trim(CAST(l_orderkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS order_pk,
           md5(coalesce(nullif(replace(upper(trim(CAST(l_quantity AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(l_extendedprice AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff
    FROM order_line_extract
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber, extracted_at ORDER BY landed_at) = 1
)
SELECT order_pk, l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price,
       CAST(timezone('UTC', extracted_at) AS DATE) AS load_date, src_system AS record_source, hashdiff
FROM copies
QUALIFY row_number() OVER (PARTITION BY order_pk, l_linenumber, hashdiff ORDER BY extracted_at) = 1
