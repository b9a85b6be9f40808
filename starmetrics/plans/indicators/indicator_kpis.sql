-- indicator kpis: expected rows, computed over the raw observations.
WITH merged AS (
    SELECT entity, code, obs_date, value, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, code, obs_date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM indicator_obs
    ) WHERE rn = 1
),
ipca AS (SELECT entity, obs_date, value FROM merged WHERE code = 'IPCA'),
spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(date_trunc('month', obs_date)) FROM ipca), (SELECT max(date_trunc('month', obs_date)) FROM ipca), INTERVAL 1 MONTH)) AS DATE) AS month_start
),
s AS (
    SELECT e.entity, sp.month_start, i.value AS ipca
    FROM (SELECT DISTINCT entity FROM ipca) e CROSS JOIN spine sp
    LEFT JOIN ipca i ON i.entity = e.entity AND i.obs_date = sp.month_start
),
i12 AS (
    SELECT a.entity, a.month_start,
           (SELECT (product(1 + CAST(b.ipca AS DOUBLE) / 100) - 1) * 100 FROM s b
             WHERE b.entity = a.entity AND b.month_start BETWEEN CAST(a.month_start - INTERVAL 11 MONTH AS DATE) AND a.month_start) AS ipca_12m
    FROM s a
),
ma AS (
    SELECT a.entity, a.month_start, a.ipca,
           (SELECT avg(CAST(b.ipca AS DOUBLE)) FROM s b WHERE b.entity = a.entity
              AND b.month_start BETWEEN CAST(a.month_start - INTERVAL 2 MONTH AS DATE) AND a.month_start) AS ipca_ma3,
           (SELECT avg(CAST(b.ipca AS DOUBLE)) FROM s b WHERE b.entity = a.entity
              AND b.month_start BETWEEN CAST(a.month_start - INTERVAL 11 MONTH AS DATE) AND a.month_start) AS ipca_ma12
    FROM s a
),
span AS (SELECT entity, CAST(date_trunc('month', min(obs_date)) AS DATE) AS first_month, CAST(date_trunc('month', max(obs_date)) AS DATE) AS last_month FROM merged GROUP BY entity)
SELECT sp.entity, sp.first_month, sp.last_month,
       'Período: ' || ['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'][month(sp.first_month)] || '/' || CAST(year(sp.first_month) AS VARCHAR)
       || ' a ' || ['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'][month(sp.last_month)] || '/' || CAST(year(sp.last_month) AS VARCHAR) AS period_label,
       i.ipca_12m,
       CASE WHEN i.ipca_12m IS NULL THEN 'Sem dados'
            ELSE replace(printf('%.2f', round(i.ipca_12m, 2)), '.', ',') || '% nos últimos 12 meses' END AS ipca_12m_label
FROM span sp LEFT JOIN i12 i ON i.entity = sp.entity AND i.month_start = sp.last_month
