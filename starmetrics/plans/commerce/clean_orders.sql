-- Typed orders with order date and delivery fields (complete days, truncated).
SELECT order_id, customer_id, status, purchased_at, approved_at, shipped_at, delivered_at, estimated_at,
       CAST(purchased_at AS DATE) AS order_date,
       CAST(trunc((epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400000000.0) AS BIGINT) AS delivery_days,
       delivered_at <= estimated_at AS on_time,
       CASE WHEN delivered_at <= estimated_at THEN 0
            WHEN delivered_at > estimated_at THEN CAST(trunc((epoch_us(delivered_at) - epoch_us(estimated_at)) / 86400000000.0) AS BIGINT) END AS delay_days
FROM shop_orders
WHERE order_id IS NOT NULL AND order_id <> ''
