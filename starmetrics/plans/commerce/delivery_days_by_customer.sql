-- Delivered orders and mean delivery days per customer.
SELECT customer_id, count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
       avg(CASE WHEN status = 'delivered' THEN CAST(floor((epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400000000.0) AS BIGINT) END) AS mean_delivery_days
FROM shop_orders GROUP BY customer_id
