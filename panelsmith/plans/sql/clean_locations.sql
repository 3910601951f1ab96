SELECT iso_code, row_no, location, continent, population, population_density, gdp_per_capita, median_age,
       hospital_beds_per_thousand, human_development_index
FROM first_place_rows WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false)
