-- Mean score per category and purchase month through the order-category bridge.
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
),
bridge AS (
    SELECT DISTINCT l.order_id, cat.category_en, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month_start
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id LEFT JOIN cat ON cat.product_id = l.product_id
)
SELECT b.category_en, b.month_start, count(*) AS reviews, avg(r.score) AS mean_score
FROM shop_reviews r JOIN bridge b ON b.order_id = r.order_id
WHERE r.score IS NOT NULL GROUP BY 1, 2
