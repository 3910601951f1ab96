SELECT row_number() OVER (ORDER BY o_orderkey) AS fact_sk, customer_sk, date_sk, o_custkey, n_name, r_name, order_date,
       strftime(order_date, '%Y-%m') AS month, year(order_date) || 'Q' || quarter(order_date) AS quarter,
       year(order_date)::INT AS year, IF(isnan(o_totalprice), NULL, o_totalprice) AS o_totalprice
FROM (SELECT *, o_orderdate::DATE AS order_date FROM orders)
JOIN (
    SELECT o_custkey, row_number() OVER (ORDER BY min(o_orderkey)) AS customer_sk
    FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
) USING (o_custkey)
JOIN (
    SELECT o_orderdate::DATE AS order_date, row_number() OVER (ORDER BY min(o_orderkey)) AS date_sk
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY order_date
) USING (order_date)
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
