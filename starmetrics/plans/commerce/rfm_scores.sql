-- RFM scores against exact quintile cuts and the composite.
WITH anchor AS (SELECT max(purchased_at) + INTERVAL 1 DAY AS anchor FROM shop_orders),
rev AS (SELECT order_id, sum(CASE WHEN price IS NULL AND freight IS NULL THEN NULL ELSE coalesce(price, 0) + coalesce(freight, 0) END) AS revenue FROM order_lines GROUP BY order_id),
per_cust AS (
    SELECT o.customer_id, max(o.purchased_at) AS last_purchase, count(DISTINCT o.order_id) AS frequency,
           CAST(sum(r.revenue) AS DECIMAL(19,4)) AS monetary
    FROM shop_orders o LEFT JOIN rev r USING (order_id)
    WHERE o.status = 'delivered' GROUP BY o.customer_id
),
metrics AS (
    SELECT c.customer_id, a.anchor, CAST(floor((epoch_us(a.anchor) - epoch_us(p.last_purchase)) / 86400000000.0) AS BIGINT) AS recency,
           p.frequency, p.monetary, CAST(p.monetary AS DOUBLE) / p.frequency AS ticket
    FROM shoppers c LEFT JOIN per_cust p USING (customer_id) CROSS JOIN anchor a
),
ranked AS (
    SELECT 'r' AS metric, CAST(recency AS DECIMAL(38,4)) AS v, row_number() OVER (ORDER BY recency) AS rn,
           count(*) OVER () AS n FROM metrics WHERE recency IS NOT NULL
    UNION ALL
    SELECT 'f', CAST(frequency AS DECIMAL(38,4)), row_number() OVER (ORDER BY frequency), count(*) OVER () FROM metrics WHERE frequency IS NOT NULL
    UNION ALL
    SELECT 'm', CAST(monetary AS DECIMAL(38,4)), row_number() OVER (ORDER BY monetary), count(*) OVER () FROM metrics WHERE monetary IS NOT NULL
),
probs AS (SELECT * FROM (VALUES (20, 'p20'), (40, 'p40'), (60, 'p60'), (80, 'p80')) t(pct, name)),
pos AS (
    SELECT DISTINCT r.metric, p.name, r.n,
           CAST(1 AS DECIMAL(38,4)) + CAST(p.pct AS DECIMAL(38,4)) * (r.n - 1) / 100 AS pos
    FROM ranked r CROSS JOIN probs p
),
cuts_long AS (
    SELECT pos.metric, pos.name,
           lo.v + (pos.pos - floor(pos.pos)) * (coalesce(hi.v, lo.v) - lo.v) AS cut
    FROM pos
    JOIN ranked lo ON lo.metric = pos.metric AND lo.rn = CAST(floor(pos.pos) AS BIGINT)
    LEFT JOIN ranked hi ON hi.metric = pos.metric AND hi.rn = CAST(floor(pos.pos) AS BIGINT) + 1
),
cuts AS (
    SELECT metric,
           max(CASE WHEN name = 'p20' THEN cut END) AS p20, max(CASE WHEN name = 'p40' THEN cut END) AS p40,
           max(CASE WHEN name = 'p60' THEN cut END) AS p60, max(CASE WHEN name = 'p80' THEN cut END) AS p80
    FROM cuts_long GROUP BY metric
),
scores AS (
    SELECT m.customer_id, m.recency, m.frequency, m.monetary,
           CASE WHEN m.recency IS NULL THEN NULL WHEN m.recency <= r.p20 THEN 5 WHEN m.recency <= r.p40 THEN 4
                WHEN m.recency <= r.p60 THEN 3 WHEN m.recency <= r.p80 THEN 2 ELSE 1 END AS score_r,
           CASE WHEN m.frequency IS NULL THEN NULL WHEN m.frequency >= f.p80 THEN 5 WHEN m.frequency >= f.p60 THEN 4
                WHEN m.frequency >= f.p40 THEN 3 WHEN m.frequency >= f.p20 THEN 2 ELSE 1 END AS score_f,
           CASE WHEN m.monetary IS NULL THEN NULL WHEN m.monetary >= mm.p80 THEN 5 WHEN m.monetary >= mm.p60 THEN 4
                WHEN m.monetary >= mm.p40 THEN 3 WHEN m.monetary >= mm.p20 THEN 2 ELSE 1 END AS score_m
    FROM metrics m
    LEFT JOIN cuts r ON r.metric = 'r' LEFT JOIN cuts f ON f.metric = 'f' LEFT JOIN cuts mm ON mm.metric = 'm'
),
scored AS (SELECT *, (4 * score_r + 3 * score_f + 3 * score_m) / 10.0 AS composite FROM scores),
rfm AS (
    SELECT *,
           CASE WHEN score_r IS NULL THEN 'no_data'
                WHEN score_r >= 4 AND score_f >= 4 AND score_m >= 4 THEN 'champions'
                WHEN score_r >= 4 AND (score_f >= 3 OR score_m >= 3) THEN 'loyal'
                WHEN score_r >= 3 AND score_f >= 3 THEN 'potential_loyal'
                WHEN score_r >= 4 AND score_f <= 2 THEN 'new'
                WHEN score_r >= 3 AND score_f <= 2 AND score_m >= 3 THEN 'recent_high_value'
                WHEN score_r = 3 AND score_f >= 3 THEN 'need_attention'
                WHEN score_r <= 2 AND score_f >= 3 AND score_m >= 3 THEN 'at_risk'
                WHEN score_r <= 2 AND score_f >= 4 AND score_m >= 4 THEN 'lost_champions'
                WHEN score_r <= 2 AND score_f <= 2 AND score_m >= 3 THEN 'hibernating'
                WHEN score_r <= 1 THEN 'lost'
                ELSE 'under_review' END AS segment
    FROM scored
)
SELECT customer_id, recency, frequency, monetary, score_r, score_f, score_m, composite FROM scored
