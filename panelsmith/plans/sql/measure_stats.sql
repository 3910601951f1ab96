SELECT column_name AS measure, count(value) AS n, max(value) AS max_value, avg(value) AS mean_value,
       count(nullif(value, 0)) AS nonzero_n, max(nullif(value, 0)) AS nonzero_max, avg(nullif(value, 0)) AS nonzero_mean
FROM measure_names
LEFT JOIN (
    SELECT * FROM (SELECT * FROM epidemic UNION ALL BY NAME SELECT * FROM prevention)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, iso_code, date))))
) USING (column_name)
GROUP BY column_name
