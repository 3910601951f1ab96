SELECT row_no,
       coalesce((new_cases - avg(new_cases) OVER ()) / nullif(stddev_pop(new_cases) OVER (), 0), 0) AS cases_z,
       coalesce((new_deaths - avg(new_deaths) OVER ()) / nullif(stddev_pop(new_deaths) OVER (), 0), 0) AS deaths_z
FROM national_rows WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL
