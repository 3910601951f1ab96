SELECT iso_code, date + 1 AS first_day, next_date - 1 AS last_day, (next_date - date - 1)::INT AS days
FROM (
    SELECT iso_code, date, lead(date) OVER (PARTITION BY iso_code ORDER BY date) AS next_date
    FROM national_rows WHERE iso_code IS NOT NULL AND date IS NOT NULL AND new_cases IS NOT NULL
)
WHERE days > 0
