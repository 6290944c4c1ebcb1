-- seed_load: reference result in DuckDB SQL over the source tables.
SELECT customer_id, marketing_group,
       CASE upper(trim(vip_status, ' ')) WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS vip_status
FROM cust_marketing
