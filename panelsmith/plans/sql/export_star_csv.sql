SELECT fact_sk, nullif(iso_code, '') AS iso_code, nullif(location, '') AS location, nullif(continent, '') AS continent,
       population, date,
       new_cases, total_cases, new_deaths, total_deaths, people_vaccinated, new_tests, stringency_index
FROM star
