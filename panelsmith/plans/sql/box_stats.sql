WITH observed AS (
    SELECT column_name, value
    FROM (SELECT new_cases, new_deaths FROM national_rows WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL)
    UNPIVOT (value FOR column_name IN (new_cases, new_deaths))
), boxes AS (
    SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM observed GROUP BY column_name
), whiskers AS (
    SELECT column_name, n, q1, median, q3,
           least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM observed JOIN boxes USING (column_name) GROUP BY column_name, n, q1, median, q3
)
SELECT whiskers.*, count(*) FILTER (value < whisker_low) AS n_below, count(*) FILTER (value > whisker_high) AS n_above
FROM whiskers JOIN observed USING (column_name) GROUP BY ALL
