WITH monthly AS (
-- Monthly delivered revenue, orders, ticket, growth and year to date.
WITH per_order AS (
    SELECT o.order_id, o.status = 'delivered' AS delivered, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month_start,
           CAST(o.purchased_at AS DATE) AS order_date, r.revenue
    FROM shop_orders o
    LEFT JOIN (SELECT order_id, sum(CASE WHEN price IS NULL AND freight IS NULL THEN NULL ELSE coalesce(price, 0) + coalesce(freight, 0) END) AS revenue FROM order_lines GROUP BY order_id) r USING (order_id)
),
monthly AS (
    SELECT month_start, CAST(sum(CASE WHEN delivered THEN revenue END) AS DECIMAL(19,4)) AS revenue,
           nullif(count(DISTINCT CASE WHEN delivered THEN order_id END), 0) AS orders
    FROM per_order GROUP BY month_start
),
spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM monthly), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH)) AS DATE) AS month_start
),
s AS (SELECT spine.month_start, m.revenue, m.orders FROM spine LEFT JOIN monthly m USING (month_start)),
sales AS (
    SELECT a.month_start, a.revenue, a.orders, CAST(a.revenue AS DOUBLE) / a.orders AS avg_ticket,
           CAST(coalesce(a.revenue, 0) - p1.revenue AS DOUBLE) / nullif(abs(CAST(p1.revenue AS DOUBLE)), 0) AS revenue_mom_pct,
           CAST(coalesce(a.revenue, 0) - p12.revenue AS DOUBLE) / nullif(abs(CAST(p12.revenue AS DOUBLE)), 0) AS revenue_yoy_pct,
           CAST(coalesce(a.orders, 0) - p1.orders AS DOUBLE) / nullif(abs(CAST(p1.orders AS DOUBLE)), 0) AS orders_mom_pct,
           (SELECT CAST(sum(b.revenue) AS DECIMAL(19,4)) FROM s b
             WHERE year(b.month_start) = year(a.month_start) AND b.month_start <= a.month_start) AS revenue_ytd
    FROM s a
    LEFT JOIN s p1 ON p1.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN s p12 ON p12.month_start = CAST(a.month_start - INTERVAL 12 MONTH AS DATE)
)
SELECT * FROM sales
),
rates AS (
    SELECT entity, obs_date, arg_max(struct_pack(v := value), loaded_at).v AS value
    FROM indicator_obs WHERE code = 'IPCA' GROUP BY ALL),
entities AS (SELECT DISTINCT entity FROM rates WHERE value IS NOT NULL),
levels AS (
    SELECT e.entity, m.month_start, m.revenue, m.revenue_yoy_pct,
           (SELECT product(1 + r.value / 100.0) FROM rates r
            WHERE r.entity = e.entity AND r.value IS NOT NULL AND r.obs_date < m.month_start + INTERVAL 1 MONTH) AS level
    FROM entities e, monthly m),
priced AS (
    SELECT *, revenue::DOUBLE * (SELECT arg_max(struct_pack(v := l.level), l.month_start).v FROM levels l WHERE l.entity = levels.entity) / level AS real_revenue
    FROM levels)
SELECT p.entity, p.month_start, p.revenue, p.real_revenue, p.revenue_yoy_pct,
       CASE WHEN b.real_revenue <> 0 THEN (coalesce(p.real_revenue, 0) - b.real_revenue) / abs(b.real_revenue) END AS real_yoy_pct
FROM priced p LEFT JOIN priced b ON b.entity = p.entity AND b.month_start = p.month_start - INTERVAL 12 MONTH
