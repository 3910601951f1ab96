-- Without durations, notes and time stamps.
WITH built AS (
    SELECT 1 AS step_no, 'Locations' AS step, 'extract' AS kind, count(*) AS rows_in, count(*) AS rows_out,
           NULL::BIGINT AS orphan_rows
    FROM staged_locations
    UNION ALL SELECT 2, 'Epidemic_Trend', 'extract', count(*), count(*), NULL FROM staged_epidemic
    UNION ALL SELECT 3, 'Prevention_Measures', 'extract', count(*), count(*), NULL FROM staged_prevention
    UNION ALL SELECT 4, 'Dim_Time', 'transform', count(*), coalesce(max(date) - min(date) + 1, 0), NULL
    FROM staged_epidemic
    UNION ALL SELECT 5, 'Dim_Location_Context', 'transform', count(*), count(DISTINCT iso_code), NULL
    FROM staged_locations
    UNION ALL
    SELECT 6, 'Fact_Trend', 'transform', (SELECT count(*) FROM joined_measures), count(*),
           (SELECT count(*) FROM joined_measures) - count(*)
    FROM keyed_measures
), steps AS (
    SELECT * FROM built
    UNION ALL
    SELECT 7, 'all tables', 'load', sum(rows_out)::BIGINT, sum(rows_out)::BIGINT, NULL
    FROM built WHERE kind = 'transform'
)
SELECT 'drop' AS policy, *, 'ok' AS status FROM steps
UNION ALL
SELECT 'fail', * REPLACE (IF(orphan_rows > 0, 0, rows_out) AS rows_out), IF(orphan_rows > 0, 'fail', 'ok')
FROM steps WHERE step_no < 7 OR (SELECT max(orphan_rows) FROM steps) = 0
