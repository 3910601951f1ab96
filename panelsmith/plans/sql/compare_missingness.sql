SELECT column_name,
       coalesce(avg(100 * (value IS NULL)::INT) FILTER (table_name = 'Epidemic_Trend' AND row_no IS NOT NULL), 0)
           AS epidemic_pct,
       coalesce(avg(100 * (value IS NULL)::INT) FILTER (table_name = 'Prevention_Measures' AND row_no IS NOT NULL), 0)
           AS prevention_pct
FROM wide_measure_names LEFT JOIN national_cells USING (column_name) GROUP BY column_name
