-- constraint audit: violations per rule over the raw tables.
SELECT 'r1' AS rule_id, 'shop_orders' AS table_name, 'unique' AS rule_kind, count(order_id) - count(DISTINCT order_id) AS violations FROM shop_orders
UNION ALL SELECT 'r2', 'shoppers', 'unique', count(customer_id) - count(DISTINCT customer_id) FROM shoppers
UNION ALL SELECT 'r3', 'shop_products', 'unique', count(product_id) - count(DISTINCT product_id) FROM shop_products
UNION ALL SELECT 'r4', 'shop_reviews', 'unique', count(review_id) - count(DISTINCT review_id) FROM shop_reviews
UNION ALL SELECT 'r5', 'order_lines', 'unique', (SELECT count(*) FROM order_lines WHERE order_id IS NOT NULL AND item_no IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT order_id, item_no FROM order_lines WHERE order_id IS NOT NULL AND item_no IS NOT NULL))
UNION ALL SELECT 'r6', 'indicator_obs', 'unique', (SELECT count(*) FROM indicator_obs WHERE entity IS NOT NULL AND code IS NOT NULL AND obs_date IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT entity, code, obs_date FROM indicator_obs WHERE entity IS NOT NULL AND code IS NOT NULL AND obs_date IS NOT NULL))
UNION ALL SELECT 'r7', 'order_lines', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM order_lines
UNION ALL SELECT 'r8', 'indicator_obs', 'not_null', count(*) FILTER (WHERE value IS NULL) FROM indicator_obs
UNION ALL SELECT 'r9', 'shop_orders', 'reference', count(*) FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'r10', 'order_lines', 'reference', count(*) FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'r11', 'order_lines', 'reference', count(*) FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'r12', 'shop_reviews', 'reference', count(*) FROM shop_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'r13', 'indicator_obs', 'reference', count(*) FROM indicator_obs WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM indicator_catalog WHERE code IS NOT NULL)
