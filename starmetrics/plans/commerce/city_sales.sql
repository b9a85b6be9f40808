-- Delivered sales per customer city, spellings of a name brought together.
WITH rev AS (
    SELECT order_id, sum(CASE WHEN price IS NOT NULL OR freight IS NOT NULL THEN coalesce(price, 0) + coalesce(freight, 0) END) AS revenue
    FROM order_lines GROUP BY order_id
),
cities AS (
    SELECT c.state, trim(regexp_replace(lower(strip_accents(c.city)), '\s+', ' ', 'g')) AS city,
           count(DISTINCT o.customer_id) AS customers, count(*) AS orders, CAST(sum(r.revenue) AS DECIMAL(19,4)) AS revenue
    FROM shop_orders o LEFT JOIN shoppers c USING (customer_id) LEFT JOIN rev r USING (order_id)
    WHERE o.status = 'delivered' GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share FROM cities
