-- indicator view: expected rows, computed over the raw observations.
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
),
view AS (
    SELECT f.entity, f.obs_date AS date, year(f.obs_date) AS year, month(f.obs_date) AS month,
           ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][month(f.obs_date)] AS month_name,
           quarter(f.obs_date) AS quarter, strftime(f.obs_date, '%Y-%m') AS year_month,
           CAST(year(f.obs_date) AS VARCHAR) || ' T' || CAST(quarter(f.obs_date) AS VARCHAR) AS year_quarter,
           c.code AS indicator, c.name AS indicator_name, c.category, c.unit, c.source,
           f.value, f.previous_value, f.change_pp,
           CASE WHEN c.code = 'IPCA' THEN CASE WHEN f.value IS NULL THEN 'red' WHEN f.value <= 0.30 THEN 'green' WHEN f.value <= 0.60 THEN 'yellow' WHEN f.value <= 1.00 THEN 'orange' ELSE 'red' END
            WHEN c.code = 'DESEMPREGO' THEN CASE WHEN f.value IS NULL THEN 'red' WHEN f.value <= 7 THEN 'green' WHEN f.value <= 10 THEN 'yellow' WHEN f.value <= 13 THEN 'orange' ELSE 'red' END END AS traffic_light
    FROM fact_rows f JOIN indicator_catalog c ON c.indicator_key = f.indicator_key
)
SELECT * FROM view
