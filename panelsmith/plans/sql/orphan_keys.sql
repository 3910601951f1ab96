SELECT *, count(*) OVER (PARTITION BY foreign_key) AS missing_keys
FROM (
    SELECT 'location_sk' AS foreign_key, location_sk AS key_value
    FROM (SELECT location_sk FROM dw_fact EXCEPT SELECT location_sk FROM dw_location)
    UNION ALL
    SELECT 'time_sk', time_sk FROM (SELECT time_sk FROM dw_fact EXCEPT SELECT time_sk FROM dw_time)
)
