-- Orders by total value tier.
WITH v AS (SELECT order_id, CAST(sum(price + freight) AS DECIMAL(19,4)) AS order_value FROM order_lines GROUP BY order_id)
SELECT o.order_id, v.order_value,
       CASE WHEN v.order_value IS NULL THEN NULL WHEN v.order_value >= 10000 THEN 'premium'
            WHEN v.order_value >= 1000 THEN 'standard' ELSE 'basic' END AS tier
FROM shop_orders o LEFT JOIN v USING (order_id)
