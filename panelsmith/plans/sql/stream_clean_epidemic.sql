SELECT iso_code, date, report_id,
       greatest(new_cases, 0) AS new_cases, IF(total_cases < 0, 0, total_cases) AS total_cases,
       greatest(new_deaths, 0) AS new_deaths, IF(total_deaths < 0, 0, total_deaths) AS total_deaths
FROM keyed_reports
QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY received_at, report_id) = 1
