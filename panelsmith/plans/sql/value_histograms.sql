WITH observed AS (
    SELECT 'gdp_per_capita' AS column_name, 30 AS bins, gdp_per_capita AS value FROM first_place_rows
    UNION ALL
    SELECT 'stringency_index', 50, stringency_index FROM prevention
), spans AS (
    SELECT column_name, bins, IF(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
           max(value) + margin AS high
    FROM observed WHERE value IS NOT NULL GROUP BY column_name, bins
), edges AS (
    SELECT column_name, bin::INT AS bin, bin = bins - 1 AS is_last, low + bin * ((high - low) / bins) AS bin_low,
           IF(is_last, high, low + (bin + 1) * ((high - low) / bins)) AS bin_high
    FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
)
SELECT edges.column_name, bin, bin_low, bin_high, count(value) AS n
FROM edges
LEFT JOIN observed ON observed.column_name = edges.column_name AND value >= bin_low AND (value < bin_high OR is_last)
GROUP BY ALL
