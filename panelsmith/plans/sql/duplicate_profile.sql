SELECT scope, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS rows_in_groups,
       rows_in_groups - repeated_keys AS surplus_rows, row_count - surplus_rows AS rows_left
FROM (VALUES ('raw'), ('national')) AS scopes(scope)
LEFT JOIN (
    SELECT 'raw' AS scope, count(*) AS copies FROM panel GROUP BY iso_code, date
    UNION ALL
    SELECT 'national', count(*) FROM national_rows GROUP BY iso_code, date
) USING (scope)
GROUP BY scope
