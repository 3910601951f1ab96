SELECT row_no, iso_code, date,
       coalesce(refusal, IF(row_no = min(row_no) OVER (PARTITION BY iso_code, date, refusal), 'accepted', 'repeat'))
           AS verdict
FROM (
    SELECT *, CASE
        WHEN starts_with(iso_code, 'OWID_') THEN 'aggregate'
        WHEN NOT coalesce(regexp_full_match(iso_code, '[A-Z]{3}'), false) THEN 'bad_code'
        WHEN date IS NULL THEN 'no_date'
        WHEN least(new_cases, total_cases, new_deaths, total_deaths) < 0 THEN 'negative'
        WHEN coalesce(total_cases, 0) < coalesce(new_cases, 0) OR coalesce(total_deaths, 0) < coalesce(new_deaths, 0)
            THEN 'inconsistent'
    END AS refusal
    FROM panel
)
