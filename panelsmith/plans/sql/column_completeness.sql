SELECT column_name, count(row_no) - count(value) AS null_count,
       round_even((1 - null_count / nullif(count(row_no), 0)) * 100 * 100, 0) / 100 AS completeness_pct
FROM measure_names LEFT JOIN national_cells USING (column_name) GROUP BY column_name
