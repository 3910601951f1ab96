WITH moved AS (
    SELECT * REPLACE (place AS location_sk, day AS time_sk)
    FROM star
    JOIN (SELECT iso_code, min(location_sk) AS place FROM dw_location GROUP BY iso_code) USING (iso_code)
    JOIN (SELECT date, min(time_sk) AS day FROM dw_time GROUP BY date) USING (date)
), kept AS (
    SELECT * EXCLUDE (fact_sk), fact_sk AS old_fact_sk, count(*) OVER (PARTITION BY location_sk, time_sk) AS merged_rows
    FROM moved
    QUALIFY row_number() OVER (PARTITION BY location_sk, time_sk ORDER BY fact_sk, new_cases, total_cases, new_deaths,
                               total_deaths, people_vaccinated, new_tests, stringency_index) = 1
)
SELECT row_number() OVER (ORDER BY location_sk, date) AS fact_sk, old_fact_sk, location_sk, time_sk, merged_rows,
       IF(new_cases < 0, 0, new_cases) AS new_cases,
       IF(total_cases IS NULL, NULL, max(total_cases) OVER so_far) AS total_cases,
       IF(new_deaths < 0, 0, new_deaths) AS new_deaths,
       IF(total_deaths IS NULL, NULL, max(total_deaths) OVER so_far) AS total_deaths,
       IF(people_vaccinated IS NULL, NULL, max(people_vaccinated) OVER so_far) AS people_vaccinated,
       IF(new_tests < 0, 0, new_tests) AS new_tests, stringency_index
FROM kept WINDOW so_far AS (PARTITION BY location_sk ORDER BY date)
