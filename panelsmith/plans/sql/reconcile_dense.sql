SELECT row_no, iso_code, date, location, population, dense_rows.* EXCLUDE (row_no, iso_code, date)
FROM dense_rows LEFT JOIN named_places USING (iso_code)
