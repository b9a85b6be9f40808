WITH ipca AS (SELECT DISTINCT * FROM indicator_obs WHERE code = 'IPCA'),
     months AS (
         SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                                            date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS known_on
         FROM ipca),
     heads AS (SELECT entity, known_on FROM (SELECT DISTINCT entity FROM ipca), months),
     known AS (
         SELECT h.entity, h.known_on, i.obs_date, arg_max(struct_pack(v := i.value), i.loaded_at).v AS value
         FROM heads h JOIN ipca i ON i.entity = h.entity AND i.loaded_at < h.known_on GROUP BY ALL),
     today AS (SELECT entity, obs_date, arg_max(struct_pack(v := value), loaded_at).v AS value FROM ipca GROUP BY ALL),
     latest AS (SELECT entity, known_on, max(obs_date) AS latest_month FROM known WHERE value IS NOT NULL GROUP BY ALL),
     figures AS (
         SELECT l.*,
                (SELECT (exp(sum(ln(1 + k.value / 100.0))) - 1) * 100 FROM known k
                 WHERE k.entity = l.entity AND k.known_on = l.known_on
                   AND k.obs_date BETWEEN l.latest_month - INTERVAL 11 MONTH AND l.latest_month) AS rate_known,
                (SELECT (exp(sum(ln(1 + t.value / 100.0))) - 1) * 100 FROM today t
                 WHERE t.entity = l.entity AND t.obs_date BETWEEN l.latest_month - INTERVAL 11 MONTH AND l.latest_month) AS rate_now
         FROM latest l)
SELECT h.entity, h.known_on, latest_month, rate_known, rate_now, round(rate_now - rate_known, 6) AS revision_pp
FROM heads h LEFT JOIN figures USING (entity, known_on)
