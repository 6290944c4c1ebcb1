-- customer_as_of: reference result in DuckDB SQL over the source tables.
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
),
hub AS (SELECT customer_pk, customer_id, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_pk ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM cust_staged) WHERE rn2 = 1),
sat_invar AS (SELECT customer_pk, customer_name, mkt_segment, load_date, record_source, hashdiff_invar AS hashdiff FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_pk, hashdiff_invar ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM cust_staged) WHERE rn2 = 1),
sat_var AS (SELECT customer_pk, customer_address, customer_phone, account_balance AS acct_balance, load_date, record_source, hashdiff_var AS hashdiff FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_pk, hashdiff_var ORDER BY load_date, extracted_at, record_source) AS rn2
    FROM cust_staged) WHERE rn2 = 1),
inv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_pk ORDER BY load_date DESC, hashdiff DESC) AS r
        FROM sat_invar WHERE load_date <= DATE '2024-06-30') WHERE r = 1),
va AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_pk ORDER BY load_date DESC, hashdiff DESC) AS r
       FROM sat_var WHERE load_date <= DATE '2024-06-30') WHERE r = 1)
SELECT h.customer_pk, h.customer_id, inv.customer_name, inv.mkt_segment, va.customer_address, va.customer_phone,
       va.acct_balance, inv.load_date AS invar_load_date, va.load_date AS var_load_date
FROM hub h LEFT JOIN inv ON inv.customer_pk = h.customer_pk LEFT JOIN va ON va.customer_pk = h.customer_pk
