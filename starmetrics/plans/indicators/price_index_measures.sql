-- Value, changes, compounded rates and moving averages of each price index.
WITH merged AS (
    SELECT entity, code, obs_date, arg_max(struct_pack(value := value), loaded_at).value AS value
    FROM indicator_obs WHERE code IN ('IPCA', 'IGPM') GROUP BY ALL
),
months AS (
    SELECT code, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM merged GROUP BY code
),
s AS (
    SELECT k.entity, k.code, months.month_start, m.value
    FROM (SELECT DISTINCT entity, code FROM merged) k JOIN months USING (code)
    LEFT JOIN merged m ON m.entity = k.entity AND m.code = k.code AND m.obs_date = months.month_start
)
SELECT entity, code, month_start, value, value - lag(value) OVER w AS mom_pp, value - lag(value, 12) OVER w AS yoy_pp,
       (product(1 + value / 100.0) OVER (PARTITION BY entity, code, year(month_start) ORDER BY month_start) - 1) * 100 AS rate_ytd,
       (product(1 + value / 100.0) OVER (PARTITION BY entity, code ORDER BY month_start ROWS 11 PRECEDING) - 1) * 100 AS rate_12m,
       avg(value) OVER (PARTITION BY entity, code ORDER BY month_start ROWS 2 PRECEDING) AS ma3,
       avg(value) OVER (PARTITION BY entity, code ORDER BY month_start ROWS 11 PRECEDING) AS ma12
FROM s WINDOW w AS (PARTITION BY entity, code ORDER BY month_start)
