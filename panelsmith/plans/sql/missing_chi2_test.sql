-- The statistic only: DuckDB has no chi-square distribution.
WITH by_group AS (
    SELECT column_name, count(*) AS size, count(*) - count(value) AS gaps
    FROM national_cells AS cells JOIN first_place_rows AS places ON cells.iso_code IS NOT DISTINCT FROM places.iso_code
    WHERE places.continent IS NOT NULL GROUP BY column_name, places.continent
), contingency AS (
    SELECT column_name, dof, unnest([gaps, size - gaps]) AS observed,
           unnest([size * rate, size * (1 - rate)]) AS expected
    FROM (
        SELECT *, sum(gaps) OVER target / sum(size) OVER target AS rate, count(*) OVER target - 1 AS dof
        FROM by_group WINDOW target AS (PARTITION BY column_name)
    )
)
SELECT column_name AS target, coalesce(sum(observed), 0)::BIGINT AS n_rows,
       IF(min(expected) > 0,
           round(sum(pow(greatest(abs(observed - expected) - IF(dof = 1, 0.5, 0), 0), 2) / expected), 4), NULL) AS chi2,
       IF(min(expected) > 0, max(dof), NULL)::INT AS dof
FROM measure_names LEFT JOIN contingency USING (column_name) GROUP BY column_name
