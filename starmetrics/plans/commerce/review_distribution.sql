-- Count and share of reviews per score.
SELECT score, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share FROM shop_reviews GROUP BY score
