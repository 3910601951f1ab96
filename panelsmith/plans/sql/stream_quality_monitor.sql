SELECT received_at::DATE AS arrival_date, count(*) AS reports,
       (count(iso_code) + count(date) + count(new_cases) + count(total_cases) + count(new_deaths) + count(total_deaths))
           / (6 * count(*)) AS completeness,
       count(*) FILTER ((regexp_full_match(iso_code, '[A-Z]{3}') OR starts_with(iso_code, 'OWID_')) AND date IS NOT NULL
                        AND least(new_cases, total_cases, new_deaths, total_deaths, 0) >= 0) / count(*) AS validity,
       count(*) FILTER (coalesce(total_cases, 0) >= coalesce(new_cases, 0)
           AND coalesce(total_deaths, 0) >= coalesce(new_deaths, 0))
           / count(*) AS consistency,
       count(*) FILTER (date IS NULL OR received_at::DATE - date BETWEEN 0 AND 730) / count(*) AS timeliness
FROM reports GROUP BY arrival_date
