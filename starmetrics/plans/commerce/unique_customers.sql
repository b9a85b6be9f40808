-- Distinct customers per purchase month, a NULL id counting once.
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM shop_orders GROUP BY 1
