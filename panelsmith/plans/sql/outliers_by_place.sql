SELECT iso_code, column_name, n, low, high, count(*) FILTER (value NOT BETWEEN low AND high) AS iqr_outliers,
       count(*) FILTER (NOT constant AND abs(value - mean) / deviation > 4 + 1e-9) AS z_outliers
FROM national_cells JOIN place_yardsticks USING (iso_code, column_name)
GROUP BY iso_code, column_name, n, low, high
