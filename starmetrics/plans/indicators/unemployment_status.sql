-- unemployment status: expected rows, computed over the raw observations.
WITH merged AS (
    SELECT entity, code, obs_date, value, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, code, obs_date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM indicator_obs
    ) WHERE rn = 1
), ya AS (
    SELECT entity, year(obs_date) AS year,
           avg(CASE WHEN code = 'DESEMPREGO' THEN CAST(value AS DOUBLE) END) AS unemployment_rate,
           avg(CASE WHEN code = 'PIB_VARIACAO' THEN CAST(value AS DOUBLE) END) AS gdp_growth
    FROM merged WHERE code IN ('DESEMPREGO', 'PIB_VARIACAO') GROUP BY 1, 2
)
SELECT entity, year, unemployment_rate,
       CASE WHEN unemployment_rate IS NULL THEN 'no_data' WHEN unemployment_rate <= 7 THEN 'low' WHEN unemployment_rate <= 10 THEN 'moderate'
            WHEN unemployment_rate <= 13 THEN 'high' ELSE 'very_high' END AS status
FROM ya
