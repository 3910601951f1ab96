SELECT table_name, (SELECT count(*) FROM panel) AS rows_in,
       (SELECT count(*) FROM filled_rows WHERE is_kept) AS rows_out,
       steps_run, count(row_no) AS audit_entries
FROM (VALUES ('Epidemic_Trend', 5), ('Prevention_Measures', 7)) AS recipes(table_name, steps_run)
LEFT JOIN audit_entries USING (table_name)
GROUP BY table_name, steps_run
UNION ALL
SELECT 'Locations', count(*), count(*) FILTER (NOT is_aggregate), 2, count(*) FILTER (is_aggregate)
FROM (SELECT coalesce(starts_with(iso_code, 'OWID_'), false) AS is_aggregate FROM first_place_rows)
