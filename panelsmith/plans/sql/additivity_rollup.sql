SELECT continent, grain, period,
       coalesce(sum(new_cases), 0) AS new_cases, max(day_cases) AS total_cases,
       coalesce(sum(new_deaths), 0) AS new_deaths, max(day_deaths) AS total_deaths,
       max(day_vaccinated) AS people_vaccinated, coalesce(sum(new_tests), 0) AS new_tests,
       avg(stringency_index) AS stringency_index
FROM (
    SELECT *, strftime(date, '%Y-%m') AS month, year(date) || 'Q' || quarter(date) AS quarter,
           year(date)::VARCHAR AS year,
           sum(total_cases) OVER same_day AS day_cases, sum(total_deaths) OVER same_day AS day_deaths,
           sum(people_vaccinated) OVER same_day AS day_vaccinated
    FROM placed_facts WINDOW same_day AS (PARTITION BY continent, date)
) UNPIVOT (period FOR grain IN (month, quarter, year))
GROUP BY continent, grain, period
