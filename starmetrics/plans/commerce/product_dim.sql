-- Products with English and macro category (one row per matching translation).
WITH t AS (
    SELECT p.product_id, p.category_raw, c.category_en, p.weight_g, p.length_cm
    FROM shop_products p LEFT JOIN category_names c ON c.category_raw = p.category_raw
)
SELECT product_id, category_raw, category_en,
       CASE WHEN category_en IS NULL THEN 'other'
                WHEN contains(lower(category_en), 'electronics') OR contains(lower(category_en), 'computers') OR contains(lower(category_en), 'telephony') THEN 'tech'
                WHEN contains(lower(category_en), 'furniture') OR contains(lower(category_en), 'bed') OR contains(lower(category_en), 'housewares') THEN 'home'
                WHEN contains(lower(category_en), 'fashion') OR contains(lower(category_en), 'clothing') OR contains(lower(category_en), 'shoes') THEN 'fashion'
                WHEN contains(lower(category_en), 'sport') OR contains(lower(category_en), 'leisure') THEN 'sport'
                WHEN contains(lower(category_en), 'beauty') OR contains(lower(category_en), 'health') THEN 'beauty'
                WHEN contains(lower(category_en), 'book') OR contains(lower(category_en), 'cds') OR contains(lower(category_en), 'dvds') THEN 'media'
                WHEN contains(lower(category_en), 'toys') OR contains(lower(category_en), 'baby') THEN 'kids'
                WHEN contains(lower(category_en), 'food') OR contains(lower(category_en), 'drinks') THEN 'food'
                ELSE 'other' END AS macro_category,
       weight_g, length_cm
FROM t
