SELECT row_no, iso_code, date, coalesce(last_vaccinated, 0) AS people_vaccinated, greatest(new_tests, 0) AS new_tests,
       stringency_index
FROM filled_rows WHERE is_kept
