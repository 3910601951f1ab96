SELECT * EXCLUDE (inhabitants),
       round_even(total_cases / inhabitants * 1e6 * 100, 0) / 100 AS cases_per_million,
       round_even(total_deaths / inhabitants * 1e6 * 100, 0) / 100 AS deaths_per_million,
       round_even(new_tests / inhabitants * 1e3 * 1e4, 0) / 1e4 AS tests_per_thousand,
       round_even(people_vaccinated / inhabitants * 100 * 100, 0) / 100 AS vaccination_coverage_pct,
       IF(total_cases >= 100 AND total_deaths IS NOT NULL,
          round_even(least(greatest(total_deaths / total_cases * 100, 0), 100) * 1e3, 0) / 1e3, NULL) AS cfr_pct
FROM (
    SELECT row_number() OVER (ORDER BY location_sk, date, epidemic_row_no, prevention_row_no) AS fact_sk, location_sk,
           time_sk,
           IF(new_cases < 0, 0, new_cases) AS new_cases,
           IF(total_cases IS NULL, NULL, max(total_cases) OVER series) AS total_cases,
           IF(new_deaths < 0, 0, new_deaths) AS new_deaths,
           IF(total_deaths IS NULL, NULL, max(total_deaths) OVER series) AS total_deaths,
           IF(people_vaccinated IS NULL, NULL, max(people_vaccinated) OVER series) AS people_vaccinated,
           IF(new_tests < 0, 0, new_tests) AS new_tests,
           stringency_index, nullif(population, 0) AS inhabitants
    FROM keyed_measures
    WINDOW series AS (PARTITION BY location_sk ORDER BY date, epidemic_row_no, prevention_row_no)
)
