SELECT *, (row_number() OVER (ORDER BY year, new_cases DESC, continent))::INT AS position
FROM (SELECT continent, year(date)::INT AS year, coalesce(sum(new_cases), 0) AS new_cases FROM placed_facts
    GROUP BY ALL)
