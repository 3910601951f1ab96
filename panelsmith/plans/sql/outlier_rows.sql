SELECT row_no, column_name, iso_code, date, value, IF(constant, NULL, (value - mean) / deviation) AS z,
       value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS by_iqr,
       coalesce(abs(z) > 3, false) AS by_zscore
FROM national_cells
JOIN (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           avg(value) AS mean, stddev_pop(value) AS deviation, min(value) = max(value) AS constant
    FROM national_cells WHERE column_name IN ('new_cases', 'new_deaths') GROUP BY column_name
) USING (column_name)
WHERE by_iqr OR by_zscore
