-- Monthly sales KPI row with pt-BR captions.
WITH per_order AS (
    SELECT o.order_id, o.status = 'delivered' AS delivered, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month_start, r.revenue
    FROM shop_orders o
    LEFT JOIN (SELECT order_id, sum(CASE WHEN price IS NULL AND freight IS NULL THEN NULL ELSE coalesce(price, 0) + coalesce(freight, 0) END) AS revenue
               FROM order_lines GROUP BY order_id) r USING (order_id)
),
monthly AS (
    SELECT month_start, CAST(sum(CASE WHEN delivered THEN revenue END) AS DECIMAL(19,4)) AS revenue,
           nullif(count(DISTINCT CASE WHEN delivered THEN order_id END), 0) AS orders
    FROM per_order GROUP BY month_start
),
spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM monthly), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH)) AS DATE) AS month_start
),
s AS (SELECT spine.month_start, m.revenue, m.orders FROM spine LEFT JOIN monthly m USING (month_start)),
sales AS (
    SELECT a.month_start, a.revenue, a.orders, CAST(a.revenue AS DOUBLE) / a.orders AS avg_ticket,
           CAST(coalesce(a.revenue, 0) - p1.revenue AS DOUBLE) / nullif(abs(CAST(p1.revenue AS DOUBLE)), 0) AS revenue_mom_pct
    FROM s a LEFT JOIN s p1 ON p1.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
),
dm AS (
    SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start,
           avg(CASE WHEN status = 'delivered' THEN CAST(floor((epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400000000.0) AS BIGINT) END) AS mean_delivery_days,
           CAST(nullif(count(*) FILTER (WHERE status = 'delivered' AND delivered_at <= estimated_at), 0) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE status = 'delivered'), 0) AS on_time_rate,
           avg(CASE WHEN status = 'delivered' AND delivered_at > estimated_at
                    THEN CAST(floor((epoch_us(delivered_at) - epoch_us(estimated_at)) / 86400000000.0) AS BIGINT) END) AS mean_delay_days
    FROM shop_orders GROUP BY 1
)
SELECT s.month_start, s.revenue, s.orders, s.avg_ticket, s.revenue_mom_pct,
       dm.mean_delivery_days, dm.on_time_rate, dm.mean_delay_days,
       'R$ ' || translate(format('{:,.1f}', round(s.revenue / 1000000, 1)), ',.', '.,') || 'M' AS revenue_label,
       CASE WHEN s.revenue_mom_pct IS NULL THEN ''
            ELSE CASE WHEN s.revenue_mom_pct >= 0 THEN '▲ +' ELSE '▼ ' END
                 || translate(format('{:,.1f}', round(abs(s.revenue_mom_pct) * 100, 1)), ',.', '.,') || '% vs mês anterior' END AS mom_label,
       translate(format('{:,.1f}', round(dm.mean_delivery_days, 1)), ',.', '.,') || ' dias em média' AS delivery_label
FROM sales s LEFT JOIN dm USING (month_start)
