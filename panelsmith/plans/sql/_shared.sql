-- Views of the inputs that several statements use. NaN is read as null throughout.
WITH panel AS (
    SELECT row_no, iso_code, location, continent, date,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_no, iso_code, location, continent, date)))
                THEN COLUMNS(* EXCLUDE (row_no, iso_code, location, continent, date)) END
    FROM daily_panel
), national_rows AS (
    SELECT * FROM panel WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false)
), first_place_rows AS (
    SELECT * FROM panel QUALIFY row_no = min(row_no) OVER (PARTITION BY iso_code)
), national_cells AS (
    SELECT * FROM (SELECT * EXCLUDE (location) FROM national_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, iso_code, continent, date))))
), measure_names AS (
    SELECT unnest(['new_cases', 'total_cases', 'new_deaths', 'total_deaths',
                   'people_vaccinated', 'new_tests', 'stringency_index']) AS column_name
), wide_measure_names AS (
    SELECT 'Epidemic_Trend' AS table_name,
           unnest(['new_cases', 'total_cases', 'new_cases_per_million', 'new_deaths', 'total_deaths',
                   'new_deaths_per_million', 'new_tests', 'total_tests', 'positive_rate', 'reproduction_rate',
                   'icu_patients', 'hosp_patients']) AS column_name
    UNION ALL
    SELECT 'Prevention_Measures',
           unnest(['stringency_index', 'new_vaccinations', 'total_vaccinations', 'people_vaccinated',
                   'people_fully_vaccinated', 'total_boosters', 'people_vaccinated_per_hundred',
                   'people_fully_vaccinated_per_hundred'])
), place_yardsticks AS (
    SELECT iso_code, column_name, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) = max(value) AS constant, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM national_cells
    WHERE column_name IN ('new_cases', 'new_deaths') AND iso_code IS NOT NULL AND value IS NOT NULL
    GROUP BY iso_code, column_name
), daily_findings AS (
    SELECT row_no, iso_code,
           len(list_filter([iso_code IS NULL, date IS NULL, new_cases IS NULL, total_cases IS NULL,
                            new_deaths IS NULL, total_deaths IS NULL], lambda gap: gap)) AS null_cells,
           count(*) OVER (PARTITION BY iso_code, date) > 1 AS duplicated,
           NOT coalesce(regexp_full_match(iso_code, '[A-Z]{3}') OR starts_with(iso_code, 'OWID_'), false)
               OR date IS NULL OR least(new_cases, total_cases, new_deaths, total_deaths, 0) < 0 AS invalid,
           coalesce(total_cases, 0) < coalesce(new_cases, 0)
               OR coalesce(total_deaths, 0) < coalesce(new_deaths, 0) AS inconsistent,
           coalesce(DATE '2025-03-01' - date NOT BETWEEN 0 AND 1825, false) AS untimely
    FROM panel
), daily_scorecard AS (
    SELECT dimension, issues,
           round_even((1 - issues / nullif(n * IF(dimension = 'Completeness', 6, 1), 0)) * 1e4, 0) / 1e4 AS score
    FROM (
        SELECT count(*) AS n, coalesce(sum(null_cells), 0)::BIGINT AS Completeness,
               count(*) FILTER (duplicated) AS Uniqueness, count(*) FILTER (invalid) AS Validity,
               count(*) FILTER (inconsistent) AS Consistency, count(*) FILTER (untimely) AS Timeliness
        FROM daily_findings
    ) UNPIVOT (issues FOR dimension IN (Completeness, Uniqueness, Validity, Consistency, Timeliness))
), place_findings AS (
    SELECT len(list_filter([iso_code IS NULL, location IS NULL, continent IS NULL, population IS NULL,
                            gdp_per_capita IS NULL, hospital_beds_per_thousand IS NULL],
                            lambda gap: gap)) AS null_cells,
           continent IN ('Africa', 'Asia', 'Europe', 'North America', 'South America', 'Oceania') AS known_continent,
           coalesce((regexp_full_match(iso_code, '[A-Z]{3}') OR starts_with(iso_code, 'OWID_')) AND population > 0,
               false)
               AND coalesce(gdp_per_capita > 0, true)
               AND coalesce(hospital_beds_per_thousand BETWEEN 0 AND 30, true) AS otherwise_valid,
           (iso_code IS NULL) != (location IS NULL)
               OR (regexp_full_match(iso_code, '[A-Z]{3}') AND continent IS NULL) AS inconsistent
    FROM first_place_rows
), place_scorecards AS (
    SELECT variant, dimension, issues,
           round_even((1 - issues / nullif(n * IF(dimension = 'Completeness', 6, 1), 0)) * 1e4, 0) / 1e4 AS score
    FROM (
        SELECT variant, count(null_cells) AS n, coalesce(sum(null_cells), 0)::BIGINT AS Completeness, 0 AS Uniqueness,
               count(*) FILTER (NOT (otherwise_valid AND coalesce(known_continent, variant = 'null_tolerant'))
                                AND null_cells IS NOT NULL) AS Validity,
               count(*) FILTER (inconsistent) AS Consistency
        FROM (VALUES ('strict'), ('null_tolerant')) AS variants(variant) LEFT JOIN place_findings ON true
        GROUP BY variant
    ) UNPIVOT (issues FOR dimension IN (Completeness, Uniqueness, Validity, Consistency))
), filled_rows AS (
    SELECT *,
           row_no = min(row_no) OVER (PARTITION BY iso_code, date) AS is_kept,
           IF(iso_code IS NULL, NULL, last_value(IF(total_cases < 0, 0, total_cases) IGNORE NULLS) OVER series)
               AS last_cases,
           IF(iso_code IS NULL, NULL, last_value(IF(total_deaths < 0, 0, total_deaths) IGNORE NULLS) OVER series)
               AS last_deaths,
           IF(iso_code IS NULL, NULL, last_value(people_vaccinated IGNORE NULLS) OVER series) AS last_vaccinated,
           IF(iso_code IS NULL, NULL, last_value(stringency_index IGNORE NULLS) OVER series) AS last_index
    FROM national_rows
    WINDOW series AS (PARTITION BY iso_code ORDER BY date NULLS LAST, row_no)
), dense_rows AS (
    SELECT row_no, iso_code, date,
           round_even(greatest(new_cases, 0), 0)::BIGINT AS new_cases,
           round_even(coalesce(last_cases, 0), 0)::BIGINT AS total_cases,
           round_even(greatest(new_deaths, 0), 0)::BIGINT AS new_deaths,
           round_even(coalesce(last_deaths, 0), 0)::BIGINT AS total_deaths,
           round_even(coalesce(last_vaccinated, 0), 0)::BIGINT AS people_vaccinated,
           round_even(greatest(new_tests, 0), 0)::BIGINT AS new_tests,
           round_even(coalesce(last_index, 0) * 1e3, 0) / 1e3 AS stringency_index
    FROM filled_rows WHERE is_kept
), named_places AS (
    SELECT row_number() OVER (ORDER BY row_no) AS location_sk, iso_code, location,
           round_even(coalesce(population, 0), 0)::BIGINT AS population
    FROM first_place_rows WHERE NOT starts_with(iso_code, 'OWID_') AND location IS NOT NULL
), removals AS (
    SELECT row_no, 'remove_owid_aggregates' AS step, 'iso_code' AS column_name,
           'A code starting with OWID_ sums other rows' AS reason
    FROM panel WHERE starts_with(iso_code, 'OWID_')
    UNION ALL
    SELECT row_no, 'deduplicate', '[''iso_code'', ''date'']', 'Another row has the same key'
    FROM filled_rows WHERE NOT is_kept
), cell_changes AS (
    SELECT row_no, 'clip_negatives' AS step, column_name, value AS before_value, 0::DOUBLE AS after_value,
           'A correction cannot take a count below 0' AS reason
    FROM national_cells
    WHERE value < 0 AND column_name IN ('new_cases', 'total_cases', 'new_deaths', 'total_deaths', 'new_tests')
    UNION ALL
    SELECT row_no, 'zero_impute_flow_measures', column_name, NULL, 0, 'A day without a report counts no events'
    FROM national_cells WHERE value IS NULL AND column_name IN ('new_cases', 'new_deaths', 'new_tests')
    UNION ALL
    SELECT row_no, 'forward_fill_cumulative', 'people_vaccinated', NULL, last_vaccinated, 'The last report still holds'
    FROM filled_rows WHERE people_vaccinated IS NULL AND last_vaccinated IS NOT NULL
    UNION ALL
    SELECT row_no, 'zero_fill_leading_nans', 'people_vaccinated', NULL, 0, 'Nothing had been reported yet'
    FROM filled_rows WHERE last_vaccinated IS NULL
), audit_entries AS (
    SELECT IF(column_name IN ('new_tests', 'people_vaccinated'), 'Prevention_Measures', 'Epidemic_Trend') AS table_name,
           row_no, step, column_name, before_value, after_value, false AS removed, reason
    FROM cell_changes
    UNION ALL
    SELECT unnest(['Epidemic_Trend', 'Prevention_Measures']), row_no, step, column_name, NULL, NULL, true, reason
    FROM removals
), level_cells AS (
    SELECT * FROM (
        SELECT row_no, iso_code, location, continent, date::VARCHAR AS date, strftime(date, '%Y-%m') AS month,
               year(date) || 'Q' || quarter(date) AS quarter, year(date)::VARCHAR AS year,
               (COLUMNS(['population', 'population_density', 'gdp_per_capita', 'median_age',
                         'hospital_beds_per_thousand', 'human_development_index']) + 0)::VARCHAR
        FROM national_rows
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
), level_cardinalities AS (
    SELECT name, is_level, count(DISTINCT value) AS cardinality
    FROM (
        SELECT unnest(['iso_code', 'location', 'continent', 'date', 'month', 'quarter', 'year']) AS name,
               true AS is_level
        UNION ALL
        SELECT unnest(['population', 'population_density', 'gdp_per_capita', 'median_age',
                       'hospital_beds_per_thousand', 'human_development_index']), false
    ) LEFT JOIN level_cells USING (name)
    GROUP BY name, is_level
), level_violations AS (
    SELECT x.name AS determinant, y.name AS dependent, count(*) AS row_count
    FROM level_cells AS x JOIN level_cells AS y USING (row_no)
    GROUP BY x.name, y.name, x.value HAVING min(y.value) != max(y.value)
), staged_places AS (
    SELECT row_number() OVER (ORDER BY row_no) AS location_sk, iso_code, location, continent,
           nullif(nullif(TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (row_no, iso_code, location, continent)),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE), 'inf'), '-inf')
    FROM (SELECT * FROM staged_locations WHERE iso_code IS NOT NULL
        QUALIFY row_no = min(row_no) OVER (PARTITION BY iso_code))
), epidemic AS (
    SELECT row_no, iso_code, date,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_no, iso_code, date)))
                THEN COLUMNS(* EXCLUDE (row_no, iso_code, date)) END
    FROM staged_epidemic
), prevention AS (
    SELECT row_no, iso_code, date,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_no, iso_code, date)))
                THEN COLUMNS(* EXCLUDE (row_no, iso_code, date)) END
    FROM staged_prevention
), joined_measures AS (
    SELECT e.row_no AS epidemic_row_no, p.row_no AS prevention_row_no, e.* EXCLUDE (row_no),
           p.* EXCLUDE (row_no, iso_code, date)
    FROM epidemic AS e
    LEFT JOIN prevention AS p ON e.iso_code IS NOT DISTINCT FROM p.iso_code AND e.date IS NOT DISTINCT FROM p.date
), keyed_measures AS (
    SELECT *, 1 + (date - (SELECT min(date) FROM staged_epidemic)) AS time_sk
    FROM joined_measures JOIN staged_places USING (iso_code) WHERE date IS NOT NULL
), facts AS (
    SELECT fact_sk, location_sk, time_sk,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (fact_sk, location_sk, time_sk)))
                THEN COLUMNS(* EXCLUDE (fact_sk, location_sk, time_sk)) END
    FROM dw_fact
), loaded_places AS (
    SELECT location_sk, iso_code, location, continent,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_sk, iso_code, location, continent)))
                THEN COLUMNS(* EXCLUDE (location_sk, iso_code, location, continent)) END
    FROM dw_location
), star AS (
    SELECT * FROM facts JOIN loaded_places USING (location_sk) JOIN dw_time USING (time_sk)
), placed_facts AS (
    SELECT * FROM star WHERE continent IS NOT NULL AND date IS NOT NULL
), reports AS (
    SELECT DISTINCT report_id, received_at, iso_code, date,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (report_id, received_at, iso_code, date)))
                THEN COLUMNS(* EXCLUDE (report_id, received_at, iso_code, date)) END
    FROM report_feed
), keyed_reports AS (
    SELECT * FROM reports WHERE NOT starts_with(iso_code, 'OWID_') AND date IS NOT NULL
), latest_reports AS (
    SELECT * FROM keyed_reports
    QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY received_at DESC, report_id DESC) = 1
)
