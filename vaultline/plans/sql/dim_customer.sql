-- dim_customer: reference result in DuckDB SQL over the source tables.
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
seed AS (SELECT customer_id, marketing_group, CASE upper(trim(vip_status, ' ')) WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS vip_status FROM cust_marketing),
biz AS (
    SELECT customer_pk, load_date, record_source, customer_address, acct_balance, marketing_group, vip_status, hashdiff_biz FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_pk, hashdiff_biz ORDER BY load_date, hashdiff) AS r FROM (
            SELECT v.*, m.marketing_group, m.vip_status,
                   md5(coalesce(nullif(replace(upper(trim(CAST(v.customer_address AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(v.acct_balance AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(m.marketing_group AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅') || '|' || coalesce(nullif(replace(upper(trim(CAST(m.vip_status AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff_biz
            FROM sat_var v LEFT JOIN hub h ON v.customer_pk = h.customer_pk
            LEFT JOIN seed m ON h.customer_id = m.customer_id))
    WHERE r = 1
),
spine AS (
    SELECT customer_pk, DATE '1900-01-01' AS as_of_date FROM hub
    UNION SELECT customer_pk, load_date FROM sat_invar
    UNION SELECT customer_pk, load_date FROM sat_var
    UNION SELECT customer_pk, load_date FROM biz
),
pit AS (
    SELECT s.customer_pk, s.as_of_date,
           coalesce((SELECT max(load_date) FROM sat_invar x WHERE x.customer_pk = s.customer_pk AND x.load_date <= s.as_of_date), DATE '1900-01-01') AS sat_invar_load_date,
           coalesce((SELECT max(load_date) FROM sat_var x WHERE x.customer_pk = s.customer_pk AND x.load_date <= s.as_of_date), DATE '1900-01-01') AS sat_var_load_date,
           coalesce((SELECT max(load_date) FROM biz x WHERE x.customer_pk = s.customer_pk AND x.load_date <= s.as_of_date), DATE '1900-01-01') AS sat_biz_load_date
    FROM spine s
)
SELECT p.customer_pk, h.customer_id, i.customer_name AS name, v.customer_address AS address,
       b.marketing_group, b.vip_status, p.as_of_date AS valid_as_of_date
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_pk ORDER BY as_of_date DESC) AS r FROM pit) WHERE r = 1) p
JOIN hub h ON p.customer_pk = h.customer_pk
LEFT JOIN sat_invar i ON i.customer_pk = p.customer_pk AND i.load_date = p.sat_invar_load_date
LEFT JOIN sat_var v ON v.customer_pk = p.customer_pk AND v.load_date = p.sat_var_load_date
LEFT JOIN biz b ON b.customer_pk = p.customer_pk AND b.load_date = p.sat_biz_load_date
