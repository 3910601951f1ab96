SELECT * EXCLUDE (texts),
       (texts - list_count([new_cases, total_cases, new_deaths, total_deaths, people_vaccinated, new_tests,
           stringency_index]))::INT
           AS nulled_cells
FROM (
    SELECT row_no, iso_code,
           nullif(nullif(TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (row_no, iso_code, date)),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE), 'inf'), '-inf'),
           list_count([new_cases, total_cases, new_deaths, total_deaths, people_vaccinated, new_tests,
               stringency_index]) AS texts
    FROM untyped_reports
)
