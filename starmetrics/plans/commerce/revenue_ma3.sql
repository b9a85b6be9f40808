-- Three-month moving averages of daily and monthly revenue.
WITH per_order AS (
    SELECT o.order_id, o.status = 'delivered' AS delivered, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month_start,
           CAST(o.purchased_at AS DATE) AS order_date, r.revenue
    FROM shop_orders o
    LEFT JOIN (SELECT order_id, sum(CASE WHEN price IS NULL AND freight IS NULL THEN NULL ELSE coalesce(price, 0) + coalesce(freight, 0) END) AS revenue FROM order_lines GROUP BY order_id) r USING (order_id)
),
daily AS (
    SELECT order_date, month_start, sum(CASE WHEN delivered THEN revenue END) AS day_revenue FROM per_order GROUP BY 1, 2
),
monthly AS (SELECT month_start, sum(day_revenue) AS revenue, count(day_revenue) AS sale_days FROM daily GROUP BY 1),
spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM monthly), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH)) AS DATE) AS month_start
)
SELECT s.month_start,
       CAST(sum(m.revenue) AS DOUBLE) / nullif(sum(m.sale_days), 0) AS revenue_ma3_daily,
       avg(CAST(m.revenue AS DOUBLE)) AS revenue_ma3_monthly
FROM spine s
LEFT JOIN monthly m ON m.month_start BETWEEN CAST(s.month_start - INTERVAL 2 MONTH AS DATE) AND s.month_start
GROUP BY s.month_start
