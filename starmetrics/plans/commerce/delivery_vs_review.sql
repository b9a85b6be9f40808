-- Delivery days against review score per customer state.
WITH y AS (SELECT order_id, avg(score) AS y FROM shop_reviews WHERE score IS NOT NULL GROUP BY order_id),
p AS (
    SELECT s.state, CAST(CAST(floor((epoch_us(o.delivered_at) - epoch_us(o.purchased_at)) / 86400000000.0) AS BIGINT) AS DOUBLE) AS x, y.y
    FROM shop_orders o JOIN y ON y.order_id = o.order_id LEFT JOIN shoppers s ON s.customer_id = o.customer_id
    WHERE o.status = 'delivered' AND o.delivered_at IS NOT NULL
)
SELECT state, count(*) AS pairs, avg(x) AS mean_delivery_days, avg(y) AS mean_score,
       CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p GROUP BY state
