SELECT iso_code, count(DISTINCT row_no) AS rows_in, rows_in - count(*) FILTER (removed) AS rows_out,
       count(step) AS audit_entries
FROM panel LEFT JOIN (SELECT * FROM audit_entries WHERE table_name = 'Epidemic_Trend') USING (row_no)
GROUP BY iso_code
