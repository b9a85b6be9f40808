-- Net jobs per state and month as known after each delivery.
WITH added AS (
    SELECT state, strptime(period || '01', '%Y%m%d')::DATE AS month_start, strptime(declared_period || '01', '%Y%m%d')::DATE AS declared_month,
           count(*) FILTER (WHERE movement_type = 1) AS hires, count(*) FILTER (WHERE movement_type = 2) AS separations
    FROM movements
    WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])') AND movement_type IS NOT NULL
      AND regexp_full_match(declared_period, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY ALL
),
published AS (
    SELECT *, hires - separations AS net_added,
           sum(hires - separations) OVER (PARTITION BY state, month_start ORDER BY declared_month) AS net_published
    FROM added
)
SELECT *, net_published - arg_min(net_published, declared_month) OVER (PARTITION BY state, month_start) AS revision FROM published
