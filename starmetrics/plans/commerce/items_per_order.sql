-- Delivered item rows per delivered order, per month.
WITH d AS (SELECT order_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month_start FROM shop_orders WHERE status = 'delivered'),
n AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT month_start, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS items, count(DISTINCT d.order_id) AS orders,
       CAST(coalesce(sum(n.n), 0) AS DOUBLE) / count(DISTINCT d.order_id) AS items_per_order
FROM d LEFT JOIN n USING (order_id) GROUP BY month_start
