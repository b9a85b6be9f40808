-- Dense rank of categories by delivered revenue within each month.
WITH cat AS (
    SELECT p.product_id, t.category_en,
           CASE WHEN t.category_en IS NULL THEN 'other'
                WHEN contains(lower(t.category_en), 'electronics') OR contains(lower(t.category_en), 'computers') OR contains(lower(t.category_en), 'telephony') THEN 'tech'
                WHEN contains(lower(t.category_en), 'furniture') OR contains(lower(t.category_en), 'bed') OR contains(lower(t.category_en), 'housewares') THEN 'home'
                WHEN contains(lower(t.category_en), 'fashion') OR contains(lower(t.category_en), 'clothing') OR contains(lower(t.category_en), 'shoes') THEN 'fashion'
                WHEN contains(lower(t.category_en), 'sport') OR contains(lower(t.category_en), 'leisure') THEN 'sport'
                WHEN contains(lower(t.category_en), 'beauty') OR contains(lower(t.category_en), 'health') THEN 'beauty'
                WHEN contains(lower(t.category_en), 'book') OR contains(lower(t.category_en), 'cds') OR contains(lower(t.category_en), 'dvds') THEN 'media'
                WHEN contains(lower(t.category_en), 'toys') OR contains(lower(t.category_en), 'baby') THEN 'kids'
                WHEN contains(lower(t.category_en), 'food') OR contains(lower(t.category_en), 'drinks') THEN 'food'
                ELSE 'other' END AS macro_category
    FROM shop_products p
    LEFT JOIN (SELECT category_raw, min(category_en) AS category_en FROM category_names GROUP BY category_raw) t
      ON t.category_raw = p.category_raw
), ds AS (
    SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month_start, o.customer_id, l.product_id,
           CASE WHEN l.price IS NULL AND l.freight IS NULL THEN NULL ELSE coalesce(l.price, 0) + coalesce(l.freight, 0) END AS line_revenue
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
    WHERE o.status = 'delivered'
),
r AS (SELECT ds.month_start, cat.category_en, CAST(sum(line_revenue) AS DECIMAL(19,4)) AS revenue
      FROM ds LEFT JOIN cat USING (product_id) GROUP BY 1, 2)
SELECT month_start, category_en, revenue,
       CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY coalesce(revenue, 0) DESC) AS INTEGER) AS rank
FROM r
