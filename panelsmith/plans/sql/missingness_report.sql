WITH counts AS (
    SELECT table_name, column_name, count(*) AS n, count(value) AS present_count
    FROM wide_measure_names JOIN national_cells USING (column_name) GROUP BY table_name, column_name
    UNION ALL
    SELECT unnest(['Epidemic_Trend', 'Prevention_Measures']), 'iso_code', count(*), count(iso_code) FROM national_rows
    UNION ALL
    SELECT unnest(['Epidemic_Trend', 'Prevention_Measures']), 'date', count(*), count(date) FROM national_rows
)
SELECT table_name, column_name, n - present_count AS missing_count,
       round_even(missing_count / n * 100 * 100, 0) / 100 AS missing_pct, present_count,
       round(100 - missing_pct, 2) AS present_pct
FROM counts WHERE present_count < n
