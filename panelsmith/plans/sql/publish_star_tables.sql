SELECT table_name, column_name, row_count, filled_count, CASE
    WHEN column_name IN ('new_cases', 'new_deaths', 'new_tests') THEN 'additive [SUM]'
    WHEN column_name IN ('total_cases', 'total_deaths', 'people_vaccinated') THEN 'semi_additive [MAX]'
    WHEN column_name = 'stringency_index' THEN 'non_additive [AVG]'
END AS measure_rule
FROM (
    SELECT 'dw_time' AS table_name, count(*) AS row_count, count(*) AS load_timestamp, count(COLUMNS(*)) FROM dw_time
    UNION ALL BY NAME
    SELECT 'dw_location' AS table_name, count(*) AS row_count, count(*) AS load_timestamp, count(COLUMNS(*))
    FROM loaded_places
    UNION ALL BY NAME
    SELECT 'dw_fact' AS table_name, count(*) AS row_count, count(*) AS load_timestamp, count(COLUMNS(*)) FROM facts
) UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
