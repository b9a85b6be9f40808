-- Monthly flows, pay and yearly change of net jobs per sector, macro sector, region and education group.
WITH clean AS (
    SELECT m.*, s.macro_sector, strptime(period || '01', '%Y%m%d')::DATE AS month_start,
           TRY_CAST(replace(replace(salary, '.', ''), ',', '.') AS DECIMAL(19,4)) AS pay,
           CASE WHEN regexp_matches(education, 'Analfabeto|Fundamental Incompleto') THEN 'below_primary'
                WHEN contains(education, 'Fundamental Completo') THEN 'primary'
                WHEN contains(education, 'Médio') THEN 'secondary'
                WHEN contains(education, 'Superior Incompleto') THEN 'some_tertiary'
                WHEN contains(education, 'Superior Completo') THEN 'tertiary'
                WHEN regexp_matches(education, 'Mestrado|Doutorado') THEN 'postgraduate' ELSE 'unknown' END AS education_group
    FROM movements m LEFT JOIN sectors s USING (sector)
    WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])') AND movement_type IS NOT NULL
),
members AS (
    SELECT 'sector' AS level, sector AS group_name, month_start, movement_type, pay FROM clean
    UNION ALL SELECT 'macro_sector', macro_sector, month_start, movement_type, pay FROM clean
    UNION ALL SELECT 'region', region, month_start, movement_type, pay FROM clean
    UNION ALL SELECT 'education', education_group, month_start, movement_type, pay FROM clean
),
monthly AS (
    SELECT level, group_name, month_start, nullif(count(*) FILTER (WHERE movement_type = 1), 0) AS hires,
           nullif(count(*) FILTER (WHERE movement_type = 2), 0) AS separations,
           CAST(sum(pay) FILTER (WHERE pay > 0) AS DOUBLE) / count(*) FILTER (WHERE pay > 0) AS mean_salary
    FROM members GROUP BY ALL
),
months AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM clean
),
s AS (
    SELECT k.level, k.group_name, months.month_start, m.hires, m.separations, m.mean_salary,
           CASE WHEN hires IS NOT NULL OR separations IS NOT NULL THEN coalesce(hires, 0) - coalesce(separations, 0) END AS net_jobs
    FROM (SELECT DISTINCT level, group_name FROM monthly) k CROSS JOIN months
    LEFT JOIN monthly m ON m.level = k.level AND m.group_name IS NOT DISTINCT FROM k.group_name AND m.month_start = months.month_start
)
SELECT level, group_name, month_start, hires, separations, net_jobs,
       round(separations * 100.0 / ((coalesce(hires, 0) + separations) / 2.0), 2) AS turnover, mean_salary,
       coalesce(net_jobs, 0) - lag(net_jobs, 12) OVER g AS net_yoy,
       (coalesce(net_jobs, 0) - lag(net_jobs, 12) OVER g) / nullif(abs(lag(net_jobs, 12) OVER g), 0) AS net_yoy_pct
FROM s WINDOW g AS (PARTITION BY level, group_name ORDER BY month_start)
