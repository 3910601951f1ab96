WITH observed AS (
    SELECT ln(1 + new_cases) AS value FROM national_rows WHERE new_cases > 0 AND new_deaths IS NOT NULL
), span AS (
    SELECT IF(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low, max(value) + margin AS high
    FROM observed HAVING count(*) > 0
), edges AS (
    SELECT bin::INT AS bin, low + bin * ((high - low) / 50) AS bin_low,
           IF(bin = 49, high, low + (bin + 1) * ((high - low) / 50)) AS bin_high
    FROM (SELECT *, unnest(range(50)) AS bin FROM span)
)
SELECT bin, bin_low, bin_high, count(value) AS n
FROM edges LEFT JOIN observed ON value >= bin_low AND (value < bin_high OR bin = 49)
GROUP BY ALL
