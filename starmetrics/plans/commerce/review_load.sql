-- Reviews exactly as landed.
SELECT review_id, order_id, score, title, comment, created_at, answered_at FROM shop_reviews
