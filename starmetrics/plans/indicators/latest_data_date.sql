-- latest data date: expected rows, computed over the raw observations.
SELECT entity, max(obs_date) AS latest_date, strftime(max(obs_date), '%d/%m/%Y') AS latest_label
FROM indicator_obs GROUP BY entity
