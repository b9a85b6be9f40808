WITH own AS (
    SELECT l.seller_id, l.order_id, o.status, o.shipped_at, min(l.shipping_limit_at) AS limit_at,
           sum(CASE WHEN l.price IS NOT NULL OR l.freight IS NOT NULL THEN coalesce(l.price, 0) + coalesce(l.freight, 0) END) AS revenue
    FROM order_lines l JOIN shop_orders o USING (order_id) GROUP BY ALL),
scores AS (SELECT seller_id, score FROM own JOIN shop_reviews USING (order_id) WHERE score IS NOT NULL)
SELECT seller_id, count(*) AS orders,
       CAST(sum(revenue) FILTER (status = 'delivered') AS DECIMAL(19,4)) AS revenue,
       count(*) FILTER (status = 'canceled') / count(*) AS canceled_rate,
       count(*) FILTER (shipped_at > limit_at) / nullif(count(shipped_at), 0) AS late_handover_rate,
       (SELECT avg(score) FROM scores s WHERE s.seller_id = own.seller_id) AS mean_score,
       (SELECT avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END) FROM scores s WHERE s.seller_id = own.seller_id) AS low_score_rate
FROM own GROUP BY seller_id
