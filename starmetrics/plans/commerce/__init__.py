"""E-commerce: order and line cleaning, sales star, revenue, delivery, reviews, RFM."""
