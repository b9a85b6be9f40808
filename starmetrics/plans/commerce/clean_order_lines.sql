-- Order lines with money columns and line revenue.
SELECT order_id, item_no, product_id, seller_id, shipping_limit_at,
       CAST(price AS DECIMAL(19,4)) AS price, CAST(freight AS DECIMAL(19,4)) AS freight,
       CAST(price + freight AS DECIMAL(19,4)) AS item_revenue
FROM order_lines
