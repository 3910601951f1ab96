SELECT row_no, iso_code, date, total_cases, total_deaths,
       IF(iso_code IS NULL, NULL, lag(total_cases) OVER series) AS total_cases_lag,
       IF(iso_code IS NULL, NULL, lag(total_deaths) OVER series) AS total_deaths_lag
FROM national_rows
WINDOW series AS (PARTITION BY iso_code ORDER BY date NULLS LAST, row_no)
