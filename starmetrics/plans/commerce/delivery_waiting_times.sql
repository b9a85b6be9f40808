WITH times AS (
    SELECT c.state, o.status = 'delivered' AS arrived,
           floor(epoch_us(CASE WHEN o.status = 'delivered' THEN o.delivered_at
                               ELSE (SELECT greatest(max(purchased_at), max(delivered_at)) FROM shop_orders) END - o.purchased_at)
                 / 86400000000.0)::BIGINT AS day
    FROM shop_orders o LEFT JOIN shoppers c USING (customer_id)
    WHERE o.status NOT IN ('canceled', 'unavailable')),
counted AS (SELECT state, day, count(*) FILTER (arrived) AS arrived, count(*) AS n FROM times WHERE day >= 0 GROUP BY ALL),
risks AS (SELECT state, day, arrived, sum(n) OVER (PARTITION BY state ORDER BY day DESC)::BIGINT AS at_risk FROM counted)
SELECT state, day, at_risk, arrived,
       product(1 - arrived / at_risk) OVER (PARTITION BY state ORDER BY day) AS waiting_share
FROM risks
QUALIFY arrived > 0
