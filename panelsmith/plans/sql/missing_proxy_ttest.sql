-- The statistic only: DuckDB has no t distribution.
WITH sides AS (
    SELECT t.column_name AS target, p.column_name AS proxy, t.value IS NULL AS lacking,
           count(*) AS n, avg(p.value) AS mean,
           IF(min(p.value) = max(p.value), 0, var_pop(p.value) * count(*)) AS squares
    FROM national_cells AS t JOIN national_cells AS p USING (row_no)
    WHERE t.column_name IN ('people_vaccinated', 'new_tests', 'stringency_index') AND p.value IS NOT NULL
      AND p.column_name IN ('gdp_per_capita', 'human_development_index', 'new_cases', 'total_cases')
    GROUP BY ALL
)
SELECT target, proxy, coalesce(max(n) FILTER (lacking), 0) AS n_missing,
       coalesce(max(n) FILTER (NOT lacking), 0) AS n_present,
       IF(least(n_missing, n_present) >= 5 AND sum(squares) > 0,
          round((max(mean) FILTER (lacking) - max(mean) FILTER (NOT lacking))
                / sqrt(sum(squares) / (sum(n) - 2) * (1 / n_missing + 1 / n_present)), 4), NULL) AS t_stat
FROM (
    SELECT target, unnest(['gdp_per_capita', 'human_development_index', 'new_cases', 'total_cases']) AS proxy
    FROM (SELECT unnest(['people_vaccinated', 'new_tests', 'stringency_index']) AS target)
) LEFT JOIN sides USING (target, proxy)
GROUP BY target, proxy
