-- Monthly sales of each region, state, macro category and seller with growth and year to date.
WITH priced AS (
    SELECT order_id, product_id, seller_id,
           CASE WHEN price IS NOT NULL OR freight IS NOT NULL THEN coalesce(price, 0) + coalesce(freight, 0) END AS revenue
    FROM order_lines
),
named AS (
    SELECT p.product_id, lower((SELECT min(n.category_en) FROM category_names n WHERE n.category_raw = p.category_raw)) AS name
    FROM shop_products p
),
macro AS (
    SELECT product_id,
           CASE WHEN regexp_matches(name, 'electronics|computers|telephony') THEN 'tech'
                WHEN regexp_matches(name, 'furniture|bed|housewares') THEN 'home'
                WHEN regexp_matches(name, 'fashion|clothing|shoes') THEN 'fashion'
                WHEN regexp_matches(name, 'sport|leisure') THEN 'sport'
                WHEN regexp_matches(name, 'beauty|health') THEN 'beauty'
                WHEN regexp_matches(name, 'book|cds|dvds') THEN 'media'
                WHEN regexp_matches(name, 'toys|baby') THEN 'kids'
                WHEN regexp_matches(name, 'food|drinks') THEN 'food' ELSE 'other' END AS macro_category
    FROM named
),
sold AS (SELECT order_id, customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month_start FROM shop_orders WHERE status = 'delivered'),
members AS (
    SELECT 'region' AS level, c.region AS group_name, s.month_start, s.order_id, p.revenue
    FROM sold s LEFT JOIN shoppers c USING (customer_id) LEFT JOIN priced p USING (order_id)
    UNION ALL
    SELECT 'state', c.state, s.month_start, s.order_id, p.revenue
    FROM sold s LEFT JOIN shoppers c USING (customer_id) LEFT JOIN priced p USING (order_id)
    UNION ALL
    SELECT 'macro_category', coalesce(m.macro_category, 'other'), s.month_start, s.order_id, p.revenue
    FROM sold s JOIN priced p USING (order_id) LEFT JOIN macro m USING (product_id)
    UNION ALL
    SELECT 'seller', p.seller_id, s.month_start, s.order_id, p.revenue FROM sold s JOIN priced p USING (order_id)
),
monthly AS (
    SELECT level, group_name, month_start, CAST(sum(revenue) AS DECIMAL(19,4)) AS revenue, count(DISTINCT order_id) AS orders
    FROM members GROUP BY ALL
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(purchased_at)), date_trunc('month', max(purchased_at)), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM shop_orders
),
s AS (
    SELECT k.level, k.group_name, months.month_start, m.revenue, m.orders
    FROM (SELECT DISTINCT level, group_name FROM monthly) k CROSS JOIN months
    LEFT JOIN monthly m ON m.level = k.level AND m.group_name IS NOT DISTINCT FROM k.group_name AND m.month_start = months.month_start
)
-- Every group has all months, so a fixed number of rows back is a fixed number of months back.
SELECT level, group_name, month_start, revenue, orders, CAST(revenue AS DOUBLE) / orders AS avg_ticket,
       CAST(coalesce(revenue, 0) - lag(revenue) OVER g AS DOUBLE) / nullif(abs(CAST(lag(revenue) OVER g AS DOUBLE)), 0) AS revenue_mom_pct,
       CAST(coalesce(revenue, 0) - lag(revenue, 12) OVER g AS DOUBLE) / nullif(abs(CAST(lag(revenue, 12) OVER g AS DOUBLE)), 0) AS revenue_yoy_pct,
       CAST(coalesce(orders, 0) - lag(orders) OVER g AS DOUBLE) / lag(orders) OVER g AS orders_mom_pct,
       CAST(sum(revenue) OVER (PARTITION BY level, group_name, year(month_start) ORDER BY month_start) AS DECIMAL(19,4)) AS revenue_ytd
FROM s WINDOW g AS (PARTITION BY level, group_name ORDER BY month_start)
