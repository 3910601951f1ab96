WITH winners AS (
    SELECT location_sk, time_sk, greatest(new_cases, 0) AS new_cases, total_cases,
           greatest(new_deaths, 0) AS new_deaths, total_deaths,
           people_vaccinated, greatest(new_tests, 0) AS new_tests, stringency_index
    FROM latest_reports
    JOIN (SELECT iso_code, min(location_sk) AS location_sk FROM dw_location GROUP BY iso_code) USING (iso_code)
    JOIN (SELECT date, min(time_sk) AS time_sk FROM dw_time GROUP BY date) USING (date)
)
SELECT fact_sk, winners.*, 'updated' AS action FROM facts JOIN winners USING (location_sk, time_sk)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM facts ANTI JOIN winners USING (location_sk, time_sk)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(fact_sk), 0) FROM dw_fact) + row_number() OVER (ORDER BY location_sk, time_sk) AS fact_sk,
       *, 'inserted' AS action
FROM winners ANTI JOIN facts USING (location_sk, time_sk)
