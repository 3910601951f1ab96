SELECT array_to_string(list_transform(
           [new_cases, total_cases, new_deaths, total_deaths, people_vaccinated, new_tests, stringency_index],
           lambda value: (value IS NOT NULL)::INT), '') AS pattern,
       count(*) AS row_count, count(DISTINCT iso_code) AS places, count(*) / sum(count(*)) OVER () AS share,
       min(date) AS first_date, max(date) AS last_date
FROM national_rows GROUP BY pattern
