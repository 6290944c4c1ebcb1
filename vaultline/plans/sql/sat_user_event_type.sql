-- sat_user_event_type: reference result in DuckDB SQL over the source tables.
WITH daily AS (
    SELECT user_id, event_type, CAST(ts AS DATE) AS load_date FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, CAST(ts AS DATE) ORDER BY ts DESC, event_type DESC) AS r
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    WHERE r = 1)
SELECT user_id, event_type, load_date, 'EVENTS' AS record_source, hashdiff FROM (
    SELECT *, md5(coalesce(nullif(replace(upper(trim(CAST(event_type AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) AS hashdiff,
           row_number() OVER (PARTITION BY user_id, md5(coalesce(nullif(replace(upper(trim(CAST(event_type AS VARCHAR), ' ')), 'ẞ', 'SS'), ''), '∅')) ORDER BY load_date) AS r FROM daily)
WHERE r = 1
