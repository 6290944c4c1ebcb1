-- customer_master: reference result in DuckDB SQL over the source tables.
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
newest AS (
    SELECT customer_id,
           first_value(customer_pk) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS master_pk,
           first_value(customer_name) OVER (PARTITION BY customer_id ORDER BY customer_name IS NULL OR trim(customer_name, ' ') = '', extracted_at DESC) AS name,
           first_value(mkt_segment) OVER (PARTITION BY customer_id ORDER BY mkt_segment IS NULL OR trim(mkt_segment, ' ') = '', extracted_at DESC) AS mkt_segment,
           first_value(customer_address) OVER (PARTITION BY customer_id ORDER BY customer_address IS NULL OR trim(customer_address, ' ') = '', extracted_at DESC) AS address,
           first_value(customer_phone) OVER (PARTITION BY customer_id ORDER BY customer_phone IS NULL OR trim(customer_phone, ' ') = '', extracted_at DESC) AS phone,
           first_value(account_balance) OVER (PARTITION BY customer_id ORDER BY account_balance IS NULL, extracted_at DESC) AS acct_balance,
           first_value(nation_id) OVER (PARTITION BY customer_id ORDER BY nation_id IS NULL, extracted_at DESC) AS nation_id
    FROM cust_staged
)
SELECT n.customer_id, n.master_pk, s.source_count,
       CASE WHEN trim(name, ' ') <> '' THEN name END AS name, CASE WHEN trim(mkt_segment, ' ') <> '' THEN mkt_segment END AS mkt_segment, CASE WHEN trim(address, ' ') <> '' THEN address END AS address, CASE WHEN trim(phone, ' ') <> '' THEN phone END AS phone,
       n.acct_balance, n.nation_id
FROM (SELECT DISTINCT * FROM newest) n
JOIN (SELECT customer_id, count(DISTINCT customer_pk) AS source_count FROM cust_staged GROUP BY customer_id) s
  ON n.customer_id = s.customer_id
