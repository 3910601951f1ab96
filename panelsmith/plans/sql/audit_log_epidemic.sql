SELECT * EXCLUDE (table_name) FROM audit_entries WHERE table_name = 'Epidemic_Trend'
