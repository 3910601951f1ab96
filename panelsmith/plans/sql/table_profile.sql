SELECT 'daily_panel' AS table_name, count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE daily_panel))::INT AS column_count,
       count(DISTINCT iso_code) AS places, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date
FROM daily_panel
UNION ALL
SELECT 'staged_epidemic', count(*), 6, count(DISTINCT iso_code), count(DISTINCT date), min(date), max(date)
FROM staged_epidemic
UNION ALL
SELECT 'staged_prevention', count(*), 5, count(DISTINCT iso_code), count(DISTINCT date), min(date), max(date)
FROM staged_prevention
