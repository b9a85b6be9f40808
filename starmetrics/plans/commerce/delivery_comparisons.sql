-- Monthly delivery figures of each region, state, macro category and seller.
WITH named AS (
    SELECT p.product_id, lower((SELECT min(n.category_en) FROM category_names n WHERE n.category_raw = p.category_raw)) AS name
    FROM shop_products p
),
macro AS (
    SELECT product_id,
           CASE WHEN regexp_matches(name, 'electronics|computers|telephony') THEN 'tech'
                WHEN regexp_matches(name, 'furniture|bed|housewares') THEN 'home'
                WHEN regexp_matches(name, 'fashion|clothing|shoes') THEN 'fashion'
                WHEN regexp_matches(name, 'sport|leisure') THEN 'sport'
                WHEN regexp_matches(name, 'beauty|health') THEN 'beauty'
                WHEN regexp_matches(name, 'book|cds|dvds') THEN 'media'
                WHEN regexp_matches(name, 'toys|baby') THEN 'kids'
                WHEN regexp_matches(name, 'food|drinks') THEN 'food' ELSE 'other' END AS macro_category
    FROM named
),
members AS (
    SELECT 'region' AS level, c.region AS group_name, o.order_id FROM shop_orders o LEFT JOIN shoppers c USING (customer_id)
    UNION ALL
    SELECT 'state', c.state, o.order_id FROM shop_orders o LEFT JOIN shoppers c USING (customer_id)
    UNION ALL
    SELECT DISTINCT 'macro_category', coalesce(m.macro_category, 'other'), l.order_id FROM order_lines l LEFT JOIN macro m USING (product_id)
    UNION ALL
    SELECT DISTINCT 'seller', seller_id, order_id FROM order_lines
),
days AS (
    SELECT order_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month_start, status = 'delivered' AS done,
           delivered_at <= estimated_at AS on_time,
           floor((epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400000000.0) AS taken,
           floor((epoch_us(estimated_at) - epoch_us(purchased_at)) / 86400000000.0) AS promised,
           floor((epoch_us(delivered_at) - epoch_us(estimated_at)) / 86400000000.0) AS late
    FROM shop_orders
)
SELECT level, group_name, month_start, count(*) FILTER (WHERE done) AS delivered_orders,
       avg(taken) FILTER (WHERE done) AS mean_delivery_days, avg(promised) AS mean_promised_days,
       nullif(count(*) FILTER (WHERE done AND on_time), 0) / count(*) FILTER (WHERE done) AS on_time_rate,
       avg(late) FILTER (WHERE done AND NOT on_time) AS mean_delay_days
FROM members JOIN days USING (order_id) GROUP BY ALL
