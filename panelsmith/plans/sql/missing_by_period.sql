SELECT column_name, grain, period, count(*) AS row_count, count(*) - count(value) AS missing_count,
       missing_count / row_count * 100 AS missing_pct, 100 - missing_pct AS present_pct
FROM (
    SELECT *, unnest(['month', 'year']) AS grain, unnest([strftime(date, '%Y-%m'), year(date)::VARCHAR]) AS period
    FROM national_cells WHERE date IS NOT NULL AND column_name IN ('new_cases', 'people_vaccinated', 'stringency_index')
)
GROUP BY column_name, grain, period
