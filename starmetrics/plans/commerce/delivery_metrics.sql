-- Delivery figures per purchase month.
WITH dm AS (
    SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start,
           avg(CASE WHEN status = 'delivered' THEN CAST(floor((epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400000000.0) AS BIGINT) END) AS mean_delivery_days,
           avg(CAST(floor((epoch_us(estimated_at) - epoch_us(purchased_at)) / 86400000000.0) AS BIGINT)) AS mean_promised_days,
           CAST(nullif(count(*) FILTER (WHERE status = 'delivered' AND delivered_at <= estimated_at), 0) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE status = 'delivered'), 0) AS on_time_rate,
           avg(CASE WHEN status = 'delivered' AND delivered_at > estimated_at THEN CAST(floor((epoch_us(delivered_at) - epoch_us(estimated_at)) / 86400000000.0) AS BIGINT) END) AS mean_delay_days
    FROM shop_orders GROUP BY 1
)
SELECT * FROM dm
