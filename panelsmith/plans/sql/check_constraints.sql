SELECT *, violations = 0 AS passed
FROM (
    SELECT 'dw_location' AS table_name, count(*) - count(DISTINCT location_sk) AS primary_key,
           count(*) - count(iso_code) AS not_null_iso_code,
           count(iso_code) - count(DISTINCT iso_code) AS unique_iso_code,
           count(*) FILTER (length(iso_code) > 10) AS length_iso_code,
           count(*) FILTER (length(location) > 100) AS length_location
    FROM dw_location
    UNION ALL BY NAME
    SELECT 'dw_time' AS table_name, count(*) - count(DISTINCT time_sk) AS primary_key,
           count(*) - count(date) AS not_null_date, count(date) - count(DISTINCT date) AS unique_date
    FROM dw_time
    UNION ALL BY NAME
    SELECT 'dw_fact' AS table_name, count(*) - count(DISTINCT fact_sk) AS primary_key,
           count(*) - count(location_sk) AS not_null_location_sk, count(*) - count(time_sk) AS not_null_time_sk,
           count(location_sk || ',' || time_sk) - count(DISTINCT location_sk || ',' || time_sk) AS unique_grain,
           count(location_sk) FILTER (location_sk NOT IN (SELECT location_sk FROM dw_location)) AS foreign_location_sk,
           count(time_sk) FILTER (time_sk NOT IN (SELECT time_sk FROM dw_time)) AS foreign_time_sk
    FROM dw_fact
) UNPIVOT (violations FOR constraint_name IN (COLUMNS(* EXCLUDE (table_name))))
