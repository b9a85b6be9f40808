-- Rows of each published table of the sales model, and fact rows with a link that finds nothing.
SELECT 'calendar' AS table_name, 'dimension' AS kind, CAST(DATE '2026-12-31' - DATE '2019-01-01' + 1 AS BIGINT) AS row_count, NULL AS unmatched_rows
UNION ALL SELECT 'customers', 'dimension', count(*), NULL FROM shoppers
UNION ALL SELECT 'sellers', 'dimension', count(*), NULL FROM (SELECT DISTINCT seller_id FROM order_lines)
UNION ALL SELECT 'products', 'dimension', count(*), NULL FROM shop_products
UNION ALL
SELECT 'orders', 'fact', count(*), count(*) FILTER (WHERE NOT (
           EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = o.customer_id)
           AND coalesce(CAST(purchased_at AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2026-12-31', false)))
FROM shop_orders o WHERE order_id <> ''
UNION ALL
SELECT 'order_lines', 'fact', count(*), count(*) FILTER (WHERE NOT (
           EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id AND o.order_id <> '')
           AND EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id) AND seller_id IS NOT NULL))
FROM order_lines l
UNION ALL
SELECT 'reviews', 'fact', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id AND o.order_id <> ''))
FROM shop_reviews r
