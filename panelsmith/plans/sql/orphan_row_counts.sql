SELECT *, orphan_rows = 0 AS passed
FROM (
    SELECT 'location_sk' AS foreign_key, count(*) AS fact_rows, count(*) - count(dw_location.location_sk) AS orphan_rows
    FROM dw_fact LEFT JOIN dw_location ON dw_fact.location_sk = dw_location.location_sk
    UNION ALL
    SELECT 'time_sk', count(*), count(*) - count(dw_time.time_sk)
    FROM dw_fact LEFT JOIN dw_time ON dw_fact.time_sk = dw_time.time_sk
)
