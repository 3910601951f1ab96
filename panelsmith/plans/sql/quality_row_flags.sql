SELECT row_no, null_cells > 0 AS incomplete, duplicated, invalid, inconsistent, untimely FROM daily_findings
