SELECT dimension, score, issues,
       CASE WHEN score >= 0.95 THEN 'target' WHEN score >= 0.8 THEN 'warning' ELSE 'failing' END AS band,
       avg(score) OVER () AS overall_score
FROM daily_scorecard
