SELECT location_sk, strftime(date, '%Y-%m') AS month, iso_code, count(*) AS fact_rows,
       coalesce(sum(new_cases), 0) AS new_cases, max(total_cases) AS total_cases,
       coalesce(sum(new_deaths), 0) AS new_deaths, max(total_deaths) AS total_deaths,
       max(people_vaccinated) AS people_vaccinated, coalesce(sum(new_tests), 0) AS new_tests,
       avg(stringency_index) AS stringency_index,
       max(total_cases) / nullif(population, 0) * 1e6 AS cases_per_million,
       max(total_deaths) / nullif(population, 0) * 1e6 AS deaths_per_million,
       max(new_tests) / nullif(population, 0) * 1e3 AS tests_per_thousand,
       max(people_vaccinated) / nullif(population, 0) * 100 AS vaccination_coverage_pct
FROM star WHERE date IS NOT NULL
GROUP BY location_sk, month, iso_code, population
