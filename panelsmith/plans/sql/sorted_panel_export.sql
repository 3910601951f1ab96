SELECT row_number() OVER (ORDER BY year(date) NULLS LAST, new_cases DESC NULLS LAST, row_no) AS position,
       row_no, iso_code, date, year(date)::INT AS year, new_cases
FROM national_rows
