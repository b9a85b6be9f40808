-- On-time rate of delivered orders per customer state.
SELECT s.state, count(*) AS delivered_orders,
       CAST(count(*) FILTER (WHERE o.delivered_at <= o.estimated_at) AS DOUBLE) / count(*) AS on_time_rate
FROM shop_orders o LEFT JOIN shoppers s ON s.customer_id = o.customer_id
WHERE o.status = 'delivered' GROUP BY s.state
