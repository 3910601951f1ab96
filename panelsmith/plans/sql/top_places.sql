SELECT measure, (row_number() OVER (PARTITION BY measure ORDER BY peak DESC, iso_code))::INT AS position, iso_code, peak
FROM (
    SELECT 'total_cases' AS measure, iso_code, max(total_cases) AS peak FROM epidemic GROUP BY iso_code
    UNION ALL
    SELECT 'people_vaccinated', iso_code, max(people_vaccinated) FROM prevention GROUP BY iso_code
)
WHERE iso_code IS NOT NULL AND peak IS NOT NULL
QUALIFY position <= 10
