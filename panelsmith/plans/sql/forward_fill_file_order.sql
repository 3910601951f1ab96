SELECT * EXCLUDE (given),
       greatest(list_count([total_tests, total_vaccinations, people_fully_vaccinated, total_boosters]) - given, 0)::INT
           AS filled_cells
FROM (
    SELECT row_no, iso_code, date,
           list_count([total_tests, total_vaccinations, people_fully_vaccinated, total_boosters]) AS given,
           IF(iso_code IS NULL, NULL, last_value(total_tests IGNORE NULLS) OVER series) AS total_tests,
           IF(iso_code IS NULL, NULL, last_value(total_vaccinations IGNORE NULLS) OVER series) AS total_vaccinations,
           IF(iso_code IS NULL, NULL, last_value(people_fully_vaccinated IGNORE NULLS) OVER series)
               AS people_fully_vaccinated,
           IF(iso_code IS NULL, NULL, last_value(total_boosters IGNORE NULLS) OVER series) AS total_boosters
    FROM national_rows
    WINDOW series AS (PARTITION BY iso_code ORDER BY row_no)
)
