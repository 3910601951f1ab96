SELECT *, (row_number() OVER (ORDER BY year, new_cases DESC, continent))::INT AS position
FROM (
    SELECT places.continent, year(kept.date)::INT AS year, sum(greatest(kept.new_cases, 0)) AS new_cases
    FROM filled_rows AS kept JOIN first_place_rows AS places USING (iso_code)
    WHERE is_kept AND kept.date IS NOT NULL AND places.continent IS NOT NULL
    GROUP BY ALL
)
