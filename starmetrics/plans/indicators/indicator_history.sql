SELECT entity, code, obs_date, value, loaded_at AS valid_from,
       (SELECT min(later.loaded_at) FROM indicator_obs later
        WHERE later.entity = o.entity AND later.code = o.code AND later.obs_date = o.obs_date
          AND later.loaded_at > o.loaded_at) AS valid_to
FROM (SELECT DISTINCT entity, code, obs_date, loaded_at, value FROM indicator_obs) o
