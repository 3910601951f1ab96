SELECT * FROM (
    SELECT iso_code, date, unnest(['total_cases', 'total_deaths', 'people_vaccinated', 'stringency_index'])
               AS column_name,
           unnest(audited) AS audited_value, coalesce(unnest(dense), 0) AS dense_value
    FROM (
        SELECT iso_code, date, [last_cases, last_deaths, last_vaccinated, last_index] AS dense,
               [IF(total_cases IS NULL, NULL, greatest(max(total_cases) OVER series, 0)),
                IF(total_deaths IS NULL, NULL, greatest(max(total_deaths) OVER series, 0)),
                max(coalesce(last_vaccinated, 0)) OVER series, stringency_index] AS audited
        FROM filled_rows WHERE is_kept AND iso_code IS NOT NULL AND date IS NOT NULL
        WINDOW series AS (PARTITION BY iso_code ORDER BY date)
    )
) WHERE audited_value IS DISTINCT FROM dense_value
