-- Activity and second purchases of customers by the month of their first delivered purchase.
WITH bought AS (
    SELECT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS bought_in,
           row_number() OVER (PARTITION BY customer_id ORDER BY purchased_at) AS nth
    FROM shop_orders WHERE status = 'delivered'
),
customers AS (
    SELECT customer_id, min(bought_in) AS cohort_month, min(bought_in) FILTER (WHERE nth = 2) AS second_in, list(DISTINCT bought_in) AS active_in
    FROM bought GROUP BY customer_id
),
months AS (
    SELECT CAST(unnest(generate_series((SELECT min(bought_in) FROM bought), (SELECT max(bought_in) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month_start
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since, count(*) AS cohort_size,
       count(*) FILTER (WHERE list_contains(active_in, month_start)) AS active_customers,
       count(*) FILTER (WHERE list_contains(active_in, month_start)) / count(*) AS retention,
       count(*) FILTER (WHERE second_in <= month_start) AS repeat_customers,
       count(*) FILTER (WHERE second_in <= month_start) / count(*) AS repeat_rate
FROM customers JOIN months ON month_start >= cohort_month GROUP BY cohort_month, month_start
