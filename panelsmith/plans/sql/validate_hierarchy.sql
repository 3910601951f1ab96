SELECT hierarchy, from_level, to_level, depth, x.cardinality AS card_from, y.cardinality AS card_to,
       count(row_count) AS violating_values, coalesce(sum(row_count), 0)::BIGINT AS violating_rows,
       violating_values = 0 AS holds
FROM (
    VALUES ('place', 'iso_code', 'location', 2), ('place', 'location', 'continent', 3),
           ('time', 'date', 'month', 2), ('time', 'month', 'quarter', 3), ('time', 'quarter', 'year', 4)
) AS edges(hierarchy, from_level, to_level, depth)
JOIN level_cardinalities AS x ON x.name = from_level
JOIN level_cardinalities AS y ON y.name = to_level
LEFT JOIN level_violations ON determinant = from_level AND dependent = to_level
GROUP BY hierarchy, from_level, to_level, depth, card_from, card_to
