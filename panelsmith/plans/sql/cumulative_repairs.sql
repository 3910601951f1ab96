SELECT row_no, column_name, iso_code, date, value AS before_value,
       max(value) OVER (PARTITION BY iso_code, column_name ORDER BY date, row_no) AS after_value
FROM national_cells
WHERE iso_code IS NOT NULL AND date IS NOT NULL AND column_name IN ('total_cases', 'total_deaths', 'people_vaccinated')
QUALIFY before_value < after_value
