-- check_not_null: reference result in DuckDB SQL over the source tables.
SELECT * FROM cust_extract WHERE c_phone IS NULL
