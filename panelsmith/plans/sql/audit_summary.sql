SELECT table_name, step, count(*) AS changes,
       string_agg(DISTINCT column_name, ', ' ORDER BY column_name) AS columns_changed
FROM audit_entries GROUP BY table_name, step
