-- hash_diff: reference result in DuckDB SQL over the source tables.
WITH cust_staged AS (
    SELECT md5(coalesce(nullif(replace(upper(trim(CAST(c_custkey AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(src_system AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS customer_pk,
           c_custkey AS customer_id, c_nationkey AS nation_id, c_name AS customer_name,
           c_address AS customer_address, c_phone AS customer_phone, c_acctbal AS account_balance,
           c_mktsegment AS mkt_segment, src_system AS record_source,
           CAST(timezone('UTC', extracted_at) AS DATE) AS load_date, extracted_at, landed_at,
           md5(coalesce(nullif(replace(upper(trim(CAST(c_name AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(c_mktsegment AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff_invar,
           md5(coalesce(nullif(replace(upper(trim(CAST(c_address AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(c_phone AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(c_acctbal AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff_var
    FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey, extracted_at ORDER BY landed_at) AS rn
          FROM cust_extract) WHERE rn = 1
)
SELECT customer_id AS c_custkey, extracted_at, hashdiff_invar, hashdiff_var FROM cust_staged
