WITH peaks AS (
    SELECT location_sk, max(total_cases) AS cases, max(total_deaths) AS deaths, max(new_tests) AS tests,
           max(people_vaccinated) AS vaccinated
    FROM facts GROUP BY location_sk
), declared(rate, unit, aggregation) AS (
    VALUES ('cases_per_million', 'per million inhabitants', 'MAX'),
           ('deaths_per_million', 'per million inhabitants', 'MAX'),
           ('tests_per_thousand', 'per thousand inhabitants', 'MAX'),
           ('vaccination_coverage_pct', 'percent of population', 'MAX'),
           ('cfr_pct', 'percent of cases', 'RECOMPUTE')
), place_rates AS (
    SELECT *, cases / nullif(population, 0) * 1e6 AS cases_per_million,
           deaths / nullif(population, 0) * 1e6 AS deaths_per_million,
           tests / nullif(population, 0) * 1e3 AS tests_per_thousand,
           vaccinated / nullif(population, 0) * 100 AS vaccination_coverage_pct,
           IF(cases >= 100 AND deaths IS NOT NULL, least(greatest(deaths / cases * 100, 0), 100), NULL) AS cfr_pct
    FROM peaks JOIN loaded_places USING (location_sk)
), points AS (
    SELECT * FROM place_rates
    UNPIVOT (y FOR rate IN (cases_per_million, deaths_per_million, tests_per_thousand, vaccination_coverage_pct,
                            cfr_pct))
    UNPIVOT (x FOR attribute IN (population_density, gdp_per_capita, median_age, hospital_beds_per_thousand,
                                 human_development_index))
)
SELECT rate, attribute, unit, aggregation, count(x) AS places,
       IF(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       IF(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS slope
FROM (SELECT *, unnest(['population_density', 'gdp_per_capita', 'median_age', 'hospital_beds_per_thousand',
                        'human_development_index']) AS attribute FROM declared)
LEFT JOIN points USING (rate, attribute)
GROUP BY rate, attribute, unit, aggregation
