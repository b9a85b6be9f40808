-- fact slice: expected rows, computed over the raw observations.
WITH merged AS (
    SELECT entity, code, obs_date, value, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, code, obs_date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM indicator_obs
    ) WHERE rn = 1
),
withcat AS (
    SELECT m.*, c.indicator_key, c.periodicity, c.category
    FROM merged m JOIN indicator_catalog c ON c.code = m.code
),
fact_rows AS (
    SELECT w.entity, w.code, w.obs_date, CAST(strftime(w.obs_date, '%Y%m%d') AS INTEGER) AS date_key, w.indicator_key,
           w.value, p.value AS previous_value, w.value - p.value AS change_pp, w.loaded_at
    FROM withcat w
    LEFT JOIN merged p ON p.entity = w.entity AND p.code = w.code
         AND p.obs_date = CAST(w.obs_date - CASE w.periodicity WHEN 'monthly' THEN INTERVAL 1 MONTH WHEN 'quarterly' THEN INTERVAL 3 MONTH END AS DATE)
    WHERE w.obs_date BETWEEN DATE '2019-01-01' AND DATE '2026-12-31'
)
SELECT f.entity, f.date_key, f.indicator_key, f.value, f.previous_value, f.change_pp, f.loaded_at
FROM fact_rows f
WHERE year(f.obs_date) BETWEEN 2022 AND 2024
  AND f.indicator_key IN (SELECT indicator_key FROM indicator_catalog WHERE category = 'inflation')
