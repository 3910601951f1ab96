SELECT row_no, iso_code, date,
       greatest(new_cases, 0) AS new_cases, IF(total_cases < 0, 0, total_cases) AS total_cases,
       greatest(new_deaths, 0) AS new_deaths, IF(total_deaths < 0, 0, total_deaths) AS total_deaths
FROM filled_rows WHERE is_kept
