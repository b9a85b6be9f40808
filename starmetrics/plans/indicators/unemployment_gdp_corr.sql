-- unemployment gdp corr: expected rows, computed over the raw observations.
WITH merged AS (
    SELECT entity, code, obs_date, value, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, code, obs_date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM indicator_obs
    ) WHERE rn = 1
),
q AS (
    SELECT entity, obs_date, CAST(max(CASE WHEN code = 'DESEMPREGO' THEN value END) AS DOUBLE) AS u,
           CAST(max(CASE WHEN code = 'PIB_VARIACAO' THEN value END) AS DOUBLE) AS g
    FROM merged WHERE code IN ('DESEMPREGO', 'PIB_VARIACAO') GROUP BY 1, 2
),
p AS (SELECT entity, CASE WHEN u IS NOT NULL AND g IS NOT NULL THEN u END AS x, CASE WHEN u IS NOT NULL AND g IS NOT NULL THEN g END AS y FROM q)
SELECT entity, count(x) AS pairs,
       CASE WHEN count(x) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p GROUP BY entity
