SELECT *, count(*) OVER () AS orphan_count, row_number() OVER (ORDER BY row_no) <= 3 AS is_example
FROM (
    SELECT row_no, iso_code, date, location_sk IS NULL AS no_location, date IS NULL AS no_time
    FROM staged_epidemic LEFT JOIN staged_places USING (iso_code)
)
WHERE no_location OR no_time
