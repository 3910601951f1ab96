SELECT date, coalesce(sum(new_cases), 0) AS new_cases, coalesce(sum(people_vaccinated), 0) AS people_vaccinated
FROM (SELECT * FROM epidemic UNION ALL BY NAME SELECT * FROM prevention)
WHERE date IS NOT NULL GROUP BY date
