-- Review figures per review month.
WITH m AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, count(*) AS reviews, avg(score) AS mean_score,
           CAST(nullif(count(*) FILTER (WHERE score = 5), 0) AS DOUBLE) / count(*) AS five_star_rate,
           CAST(nullif(count(*) FILTER (WHERE score IN (1, 2)), 0) AS DOUBLE) / count(*) AS low_star_rate,
           count(*) FILTER (WHERE score = 5) AS count_five, count(*) FILTER (WHERE score IN (1, 2)) AS count_low
    FROM shop_reviews GROUP BY 1
)
SELECT month_start, reviews, mean_score, five_star_rate, low_star_rate,
       CASE WHEN five_star_rate IS NULL AND low_star_rate IS NULL THEN NULL
               ELSE round((count_five - count_low) * 100.0 / reviews, 1) END AS nps
FROM m
