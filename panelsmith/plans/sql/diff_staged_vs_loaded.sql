WITH delivered AS (
    SELECT * FROM (SELECT * FROM epidemic QUALIFY row_no = min(row_no) OVER (PARTITION BY iso_code, date))
    LEFT JOIN (SELECT * EXCLUDE (row_no) FROM prevention
               QUALIFY row_no = min(row_no) OVER (PARTITION BY iso_code, date))
    USING (iso_code, date)
), compared AS (
    SELECT iso_code, date, count(s.row_no) > 0 AS is_delivered, count(fact_sk) AS loaded_rows,
           concat_ws(',',
               IF(bool_or(s.new_cases IS DISTINCT FROM f.new_cases), 'new_cases', NULL),
               IF(bool_or(s.new_deaths IS DISTINCT FROM f.new_deaths), 'new_deaths', NULL),
               IF(bool_or(s.new_tests IS DISTINCT FROM f.new_tests), 'new_tests', NULL),
               IF(bool_or(s.people_vaccinated IS DISTINCT FROM f.people_vaccinated), 'people_vaccinated', NULL),
               IF(bool_or(s.stringency_index IS DISTINCT FROM f.stringency_index), 'stringency_index', NULL),
               IF(bool_or(s.total_cases IS DISTINCT FROM f.total_cases), 'total_cases', NULL),
               IF(bool_or(s.total_deaths IS DISTINCT FROM f.total_deaths), 'total_deaths', NULL)
           ) AS differing,
           coalesce(max(s.new_cases), 0) - coalesce(sum(f.new_cases), 0) AS cases_delta
    FROM delivered AS s FULL JOIN star AS f USING (iso_code, date)
    WHERE iso_code IS NOT NULL AND date IS NOT NULL
    GROUP BY iso_code, date
)
SELECT iso_code, date,
       CASE WHEN loaded_rows = 0 THEN 'added' WHEN NOT is_delivered THEN 'withdrawn'
            WHEN differing <> '' THEN 'revised' WHEN loaded_rows > 1 THEN 'repeated' END AS change,
       loaded_rows, IF(change = 'revised', differing, NULL) AS changed_columns, cases_delta
FROM compared WHERE change IS NOT NULL
