SELECT * EXCLUDE (cases, deaths), IF(cases >= 100, least(greatest(deaths / cases * 100, 0), 100), NULL) AS cfr_pct
FROM (
    SELECT continent, date, count(DISTINCT location_sk) AS places,
           sum(total_cases) FILTER (population > 0)
               / sum(population) FILTER (population > 0 AND total_cases IS NOT NULL) * 1e6 AS cases_per_million,
           sum(total_deaths) FILTER (population > 0)
               / sum(population) FILTER (population > 0 AND total_deaths IS NOT NULL) * 1e6 AS deaths_per_million,
           sum(new_tests) FILTER (population > 0)
               / sum(population) FILTER (population > 0 AND new_tests IS NOT NULL) * 1e3 AS tests_per_thousand,
           sum(people_vaccinated) FILTER (population > 0)
               / sum(population) FILTER (population > 0 AND people_vaccinated IS NOT NULL) * 100
                   AS vaccination_coverage_pct,
           sum(total_cases) FILTER (total_deaths IS NOT NULL) AS cases,
           sum(total_deaths) FILTER (total_cases IS NOT NULL) AS deaths
    FROM placed_facts GROUP BY continent, date
)
