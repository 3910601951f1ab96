SELECT 'Locations' AS table_name, column_name, n - present_count AS missing_count,
       round_even(missing_count / n * 100 * 100, 0) / 100 AS missing_pct,
       present_count, round(100 - missing_pct, 2) AS present_pct
FROM (
    SELECT count(*) AS n, count(COLUMNS([
        'iso_code', 'location', 'continent', 'population', 'population_density', 'gdp_per_capita', 'median_age',
        'hospital_beds_per_thousand', 'human_development_index', 'aged_65_older', 'extreme_poverty',
        'cardiovasc_death_rate', 'diabetes_prevalence', 'life_expectancy']))
    FROM first_place_rows WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false)
) UNPIVOT (present_count FOR column_name IN (COLUMNS(* EXCLUDE (n))))
WHERE present_count < n
