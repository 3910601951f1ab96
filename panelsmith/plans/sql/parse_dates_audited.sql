SELECT row_no, date_text, day AS date, date_text IS NOT NULL AND date_text IS DISTINCT FROM day::VARCHAR AS changed
FROM (
    SELECT row_no, date AS date_text,
           regexp_extract(date, '^ *(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *$', 1) AS digits,
           IF(starts_with(digits, '0000'), NULL, TRY_CAST(digits AS DATE)) AS day
    FROM untyped_reports
)
