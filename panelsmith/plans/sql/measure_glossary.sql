-- The observed figures only.
SELECT column_name AS measure, count(value) / nullif(count(fact_sk), 0) AS filled_share,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT * FROM measure_names UNION ALL SELECT unnest([
    'cases_per_million', 'deaths_per_million', 'tests_per_thousand', 'vaccination_coverage_pct', 'cfr_pct']))
LEFT JOIN (
    SELECT * FROM facts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (fact_sk, location_sk, time_sk))))
) USING (column_name)
GROUP BY column_name
