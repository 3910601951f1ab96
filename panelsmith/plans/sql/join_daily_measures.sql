SELECT epidemic_row_no, prevention_row_no, joined.iso_code, date, continent,
       joined.* EXCLUDE (epidemic_row_no, prevention_row_no, iso_code, date)
FROM joined_measures AS joined
LEFT JOIN (SELECT * FROM staged_locations QUALIFY row_no = min(row_no) OVER (PARTITION BY iso_code)) AS places
    ON joined.iso_code IS NOT DISTINCT FROM places.iso_code
