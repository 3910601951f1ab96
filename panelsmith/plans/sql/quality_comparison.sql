SELECT dimension, daily.score AS epidemic_trend, places.score AS locations
FROM daily_scorecard AS daily
LEFT JOIN (SELECT * FROM place_scorecards WHERE variant = 'strict') AS places USING (dimension)
