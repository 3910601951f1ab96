SELECT row_number() OVER (ORDER BY day) AS time_sk, day::DATE AS date, strftime(day, '%Y-%m') AS month,
       year(day) || 'Q' || quarter(day) AS quarter, year(day)::INT AS year, (isodow(day) - 1)::INT AS day_of_week,
       isodow(day) >= 6 AS is_weekend, (day::DATE - DATE '2020-01-01')::INT AS days_since_start
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM staged_epidemic)
