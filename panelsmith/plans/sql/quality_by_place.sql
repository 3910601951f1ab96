SELECT iso_code, count(*) AS row_count, 1 - avg(null_cells) / 6 AS completeness,
       1 - avg(duplicated::INT) AS uniqueness, 1 - avg(invalid::INT) AS validity,
       1 - avg(inconsistent::INT) AS consistency, 1 - avg(untimely::INT) AS timeliness,
       (completeness + uniqueness + validity + consistency + timeliness) / 5 AS overall_score
FROM daily_findings WHERE iso_code IS NOT NULL GROUP BY iso_code
