SELECT rule, count(*) FILTER (fails) AS failing_rows, count(DISTINCT iso_code) FILTER (fails) AS failing_places,
       min(row_no) FILTER (fails) AS first_row_no
FROM (
    SELECT row_no, iso_code, rule, NOT passes AND row_no IS NOT NULL AS fails
    FROM (
        SELECT row_no, iso_code,
               coalesce(regexp_full_match(iso_code, '[A-Z]{3}') OR starts_with(iso_code, 'OWID_'), false)
                   AS code_format,
               date IS NOT NULL AS date_present,
               coalesce(continent IN ('Africa', 'Asia', 'Europe', 'North America', 'South America', 'Oceania'), false)
                   AS continent_known,
               coalesce(population > 0, false) AS population_positive,
               coalesce(gdp_per_capita > 0, true) AS gdp_positive,
               coalesce(hospital_beds_per_thousand BETWEEN 0 AND 30, true) AS beds_in_range,
               coalesce(new_cases >= 0, true) AS new_cases_not_negative,
               coalesce(total_cases >= 0, true) AS total_cases_not_negative,
               coalesce(new_deaths >= 0, true) AS new_deaths_not_negative,
               coalesce(total_deaths >= 0, true) AS total_deaths_not_negative,
               coalesce(total_cases, 0) >= coalesce(new_cases, 0) AS cases_within_total,
               coalesce(total_deaths, 0) >= coalesce(new_deaths, 0) AS deaths_within_total,
               NOT coalesce(regexp_full_match(iso_code, '[A-Z]{3}') AND continent IS NULL, false)
                   AS code_implies_continent,
               (iso_code IS NULL) = (location IS NULL) AS code_and_name_together
        FROM (SELECT 1) LEFT JOIN panel ON true
    ) UNPIVOT (passes FOR rule IN (COLUMNS(* EXCLUDE (row_no, iso_code))))
) GROUP BY rule
