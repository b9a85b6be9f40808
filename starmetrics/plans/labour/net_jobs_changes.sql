-- net jobs changes: expected rows, computed over the raw movements.
WITH raw AS (
    SELECT * FROM movements WHERE period IS NOT NULL AND period <> '' AND movement_type IS NOT NULL
),
typed AS (
    SELECT region, state, city, sector, subclass,
           TRY_CAST(replace(replace(salary, '.', ''), ',', '.') AS DECIMAL(19,4)) AS salary,
           education, movement_type,
           CASE WHEN regexp_full_match(substr(period, 1, 4), '[0-9]+') THEN TRY_CAST(substr(period, 1, 4) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(right(period, 2), '[0-9]+') THEN TRY_CAST(right(period, 2) AS INTEGER) END AS month,
           declared_period
    FROM raw
),
clean AS (
    SELECT region, state, city, sector, subclass, salary, education, movement_type, year, month,
           CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS period_date,
           CASE movement_type WHEN 1 THEN 'hire' WHEN 2 THEN 'separation' ELSE 'other' END AS movement_kind,
           CASE WHEN education IS NULL THEN 'unknown'
                WHEN contains(education, 'Analfabeto') OR contains(education, 'Fundamental Incompleto') THEN 'below_primary'
                WHEN contains(education, 'Fundamental Completo') THEN 'primary'
                WHEN contains(education, 'Médio') THEN 'secondary'
                WHEN contains(education, 'Superior Incompleto') THEN 'some_tertiary'
                WHEN contains(education, 'Superior Completo') THEN 'tertiary'
                WHEN contains(education, 'Mestrado') OR contains(education, 'Doutorado') THEN 'postgraduate'
                ELSE 'unknown' END AS education_group,
           CASE WHEN salary IS NULL OR salary <= 0 THEN 'unknown' WHEN salary <= 1412 THEN 'up_to_1'
                WHEN salary <= 2824 THEN '1_to_2' WHEN salary <= 5648 THEN '2_to_4' WHEN salary <= 14120 THEN '4_to_10'
                ELSE 'above_10' END AS salary_band,
           declared_period
    FROM typed
), flows AS (
    SELECT state, period_date AS month_start,
           nullif(count(*) FILTER (WHERE movement_type = 1), 0) AS hires,
           nullif(count(*) FILTER (WHERE movement_type = 2), 0) AS separations
    FROM clean WHERE period_date IS NOT NULL GROUP BY 1, 2
),
lf AS (
    SELECT state, month_start, hires, separations,
           CASE WHEN hires IS NULL AND separations IS NULL THEN NULL ELSE coalesce(hires, 0) - coalesce(separations, 0) END AS net_jobs,
           CASE WHEN hires IS NULL AND separations IS NULL THEN NULL ELSE (coalesce(hires, 0) + coalesce(separations, 0)) / 2.0 END AS mean_stock
    FROM flows
),
labour_flows AS (
    SELECT *, CASE WHEN separations IS NULL THEN NULL ELSE round(separations * 100.0 / mean_stock, 2) END AS turnover FROM lf
),
spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM labour_flows), (SELECT max(month_start) FROM labour_flows), INTERVAL 1 MONTH)) AS DATE) AS month_start
),
ss AS (
    SELECT k.state, sp.month_start, f.hires, f.net_jobs
    FROM (SELECT DISTINCT state FROM labour_flows) k CROSS JOIN spine sp
    LEFT JOIN labour_flows f ON f.state IS NOT DISTINCT FROM k.state AND f.month_start = sp.month_start
)
SELECT a.state, a.month_start, a.net_jobs,
       coalesce(a.net_jobs, 0) - p1.net_jobs AS net_mom,
       coalesce(a.net_jobs, 0) - p12.net_jobs AS net_yoy,
       CAST(coalesce(a.net_jobs, 0) - p12.net_jobs AS DOUBLE) / nullif(abs(p12.net_jobs), 0) AS net_yoy_pct
FROM ss a
LEFT JOIN ss p1 ON p1.state IS NOT DISTINCT FROM a.state AND p1.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
LEFT JOIN ss p12 ON p12.state IS NOT DISTINCT FROM a.state AND p12.month_start = CAST(a.month_start - INTERVAL 12 MONTH AS DATE)
