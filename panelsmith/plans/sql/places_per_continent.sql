SELECT continent, count(*) AS places, (row_number() OVER (ORDER BY count(*) DESC, continent))::INT AS position
FROM first_place_rows WHERE continent IS NOT NULL GROUP BY continent
