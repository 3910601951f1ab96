-- Without paths and the time of the refresh.
SELECT 'dw_time' AS table_name, 'time_sk' AS surrogate_key, 'date' AS grain, NULL AS foreign_keys,
       count(*) AS row_count, count(DISTINCT date) AS grain_count
FROM dw_time
UNION ALL
SELECT 'dw_location', 'location_sk', 'iso_code', NULL, count(*), count(DISTINCT iso_code) FROM dw_location
UNION ALL
SELECT 'dw_fact', 'fact_sk', 'location_sk,time_sk', 'location_sk,time_sk', count(*),
       count(DISTINCT location_sk || ',' || time_sk) FROM dw_fact
