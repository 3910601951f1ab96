SELECT variant, dimension, score, issues, avg(score) OVER (PARTITION BY variant) AS overall_score FROM place_scorecards
