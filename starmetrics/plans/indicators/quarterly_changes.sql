-- quarterly changes: expected rows, computed over the raw observations.
WITH merged AS (
    SELECT entity, code, obs_date, value, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, code, obs_date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM indicator_obs
    ) WHERE rn = 1
),
q AS (
    SELECT entity, obs_date, max(CASE WHEN code = 'DESEMPREGO' THEN value END) AS u, max(CASE WHEN code = 'PIB_VARIACAO' THEN value END) AS g
    FROM merged WHERE code IN ('DESEMPREGO', 'PIB_VARIACAO') GROUP BY 1, 2
),
spine AS (
    SELECT CAST(unnest(generate_series(
        (SELECT make_date(year(min(obs_date)), 3 * ((month(min(obs_date)) - 1) // 3) + 1, 1) FROM q),
        (SELECT max(obs_date) FROM q), INTERVAL 3 MONTH)) AS DATE) AS quarter_start
),
s AS (
    SELECT e.entity, sp.quarter_start, q.u, q.g
    FROM (SELECT DISTINCT entity FROM q) e CROSS JOIN spine sp
    LEFT JOIN q ON q.entity = e.entity AND q.obs_date = sp.quarter_start
)
SELECT a.entity, a.quarter_start, a.u AS unemployment,
       CAST(CASE WHEN a.u IS NULL AND p.u IS NULL THEN NULL ELSE coalesce(a.u, 0) - coalesce(p.u, 0) END AS DECIMAL(13,4)) AS unemployment_yoy_pp,
       a.g AS gdp_growth, a.g - p.g AS gdp_yoy_pp,
       (SELECT avg(CAST(b.u AS DOUBLE)) FROM s b WHERE b.entity = a.entity
          AND b.quarter_start BETWEEN CAST(a.quarter_start - INTERVAL 9 MONTH AS DATE) AND a.quarter_start) AS unemployment_ma4q
FROM s a LEFT JOIN s p ON p.entity = a.entity AND p.quarter_start = CAST(a.quarter_start - INTERVAL 12 MONTH AS DATE)
