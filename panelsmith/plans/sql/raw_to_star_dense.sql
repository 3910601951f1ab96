SELECT row_number() OVER (ORDER BY row_no) AS fact_sk, location_sk,
       1 + (date - (SELECT min(date) FROM national_rows)) AS time_sk,
       dense_rows.* EXCLUDE (row_no, iso_code, date)
FROM dense_rows JOIN named_places USING (iso_code) WHERE date IS NOT NULL
