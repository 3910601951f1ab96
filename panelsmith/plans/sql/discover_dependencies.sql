SELECT x.name AS determinant, y.name AS dependent, x.cardinality AS card_x, y.cardinality AS card_y,
       round_even(card_y / card_x * 1e4, 0) / 1e4 AS ratio
FROM level_cardinalities AS x JOIN level_cardinalities AS y ON x.name != y.name
WHERE x.is_level AND x.cardinality >= 2
  AND NOT EXISTS (SELECT * FROM level_violations AS found WHERE found.determinant = x.name AND found.dependent = y.name)
