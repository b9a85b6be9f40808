-- Sellers with line and distinct order counts.
SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders FROM order_lines GROUP BY seller_id
