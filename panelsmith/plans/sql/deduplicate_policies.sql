SELECT policy, row_no, iso_code, date, new_cases, total_cases, new_deaths, total_deaths
FROM (
    SELECT *, row_no = min(row_no) OVER same_key AS "first", row_no = max(row_no) OVER same_key AS "last",
           count(*) OVER same_key = 1 AS "none"
    FROM panel WINDOW same_key AS (PARTITION BY iso_code, date)
) UNPIVOT (is_kept FOR policy IN ("first", "last", "none"))
WHERE is_kept
