SELECT iso_code, date, report_id,
       IF(total_cases IS NULL, NULL, max(total_cases) OVER series) AS total_cases,
       IF(total_deaths IS NULL, NULL, max(total_deaths) OVER series) AS total_deaths,
       max(coalesce(vaccinated, 0)) OVER series AS people_vaccinated
FROM (SELECT *, last_value(people_vaccinated IGNORE NULLS) OVER (PARTITION BY iso_code ORDER BY date) AS vaccinated
    FROM latest_reports)
WINDOW series AS (PARTITION BY iso_code ORDER BY date)
