SELECT row_number() OVER (ORDER BY epidemic_row_no, prevention_row_no) AS fact_sk, location_sk, time_sk,
       new_cases, total_cases, new_deaths, total_deaths, people_vaccinated, new_tests, stringency_index
FROM keyed_measures
