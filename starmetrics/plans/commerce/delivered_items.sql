-- Lines of delivered orders.
SELECT l.* FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'delivered')
