WITH stages AS (
    SELECT 'before' AS stage, iso_code, date, new_cases, total_cases, new_deaths, total_deaths,
           people_vaccinated, new_tests, stringency_index
    FROM panel
    UNION ALL
    SELECT 'after', iso_code, date, greatest(new_cases, 0), total_cases, greatest(new_deaths, 0), total_deaths,
           0, greatest(new_tests, 0), stringency_index
    FROM filled_rows WHERE is_kept
), place_stages AS (
    SELECT 'before' AS stage, * FROM first_place_rows
    UNION ALL
    SELECT 'after', * FROM first_place_rows WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false)
), scores AS (
    SELECT 'Epidemic_Trend' AS table_name, stage,
           (count(iso_code) + count(date) + count(new_cases) + count(total_cases) + count(new_deaths)
               + count(total_deaths)) / (6 * count(*)) AS Completeness,
           count(DISTINCT (iso_code, date)) / count(*) AS Uniqueness,
           1 - (count(*) FILTER (new_cases < 0) + count(*) FILTER (new_deaths < 0)) / (2 * count(*)) AS Validity
    FROM stages GROUP BY stage
    UNION ALL
    SELECT 'Prevention_Measures', stage,
           (count(iso_code) + count(date) + count(people_vaccinated) + count(new_tests) + count(stringency_index))
               / (5 * count(*)),
           count(DISTINCT (iso_code, date)) / count(*),
           1 - count(*) FILTER (new_tests < 0) / count(*)
    FROM stages GROUP BY stage
    UNION ALL
    SELECT 'Locations', stage,
           (count(iso_code) + count(location) + count(continent) + count(population) + count(population_density)
               + count(gdp_per_capita) + count(median_age) + count(hospital_beds_per_thousand)
               + count(human_development_index)) / (9 * count(*)),
           1, 1
    FROM place_stages GROUP BY stage
)
SELECT table_name, dimension,
       round_even(max(score) FILTER (stage = 'before') * 1e4, 0) / 1e4 AS score_before,
       round_even(max(score) FILTER (stage = 'after') * 1e4, 0) / 1e4 AS score_after,
       round(score_after - score_before, 4) AS delta,
       CASE WHEN delta > 0.001 THEN 'up' WHEN delta < -0.001 THEN 'down' ELSE 'flat' END AS direction
FROM scores UNPIVOT (score FOR dimension IN (Completeness, Uniqueness, Validity))
GROUP BY table_name, dimension
