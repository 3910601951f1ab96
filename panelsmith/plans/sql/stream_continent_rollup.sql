SELECT continent, strftime(date, '%Y-%m') AS month, count(*) AS place_days,
       sum(greatest(new_cases, 0)) AS new_cases, sum(greatest(new_deaths, 0)) AS new_deaths,
       sum(greatest(new_tests, 0)) AS new_tests
FROM latest_reports
JOIN (SELECT * FROM dw_location QUALIFY location_sk = min(location_sk) OVER (PARTITION BY iso_code)) USING (iso_code)
WHERE continent IS NOT NULL GROUP BY continent, month
