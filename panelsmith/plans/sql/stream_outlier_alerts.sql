SELECT report_id, column_name, iso_code, date, value, low, high
FROM (SELECT * FROM reports UNPIVOT (value FOR column_name IN (new_cases, new_deaths)))
JOIN place_yardsticks USING (iso_code, column_name)
WHERE value NOT BETWEEN low AND high
