WITH every_day AS (
    SELECT location_sk, continent,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM placed_facts))::DATE AS date
    FROM (SELECT DISTINCT location_sk, continent FROM placed_facts)
), carried AS (
    SELECT DISTINCT location_sk, continent, date, count(fact_sk) OVER so_far > 0 AS seen,
           max(total_cases) OVER so_far AS cases,
           max(total_deaths) OVER so_far AS deaths, max(people_vaccinated) OVER so_far AS vaccinated
    FROM every_day LEFT JOIN placed_facts USING (location_sk, continent, date)
    WINDOW so_far AS (PARTITION BY location_sk ORDER BY date)
)
SELECT continent, date, count(*) FILTER (seen) AS places, coalesce(sum(cases), 0) AS total_cases,
       coalesce(sum(deaths), 0) AS total_deaths, coalesce(sum(vaccinated), 0) AS people_vaccinated
FROM carried GROUP BY continent, date
