SELECT *
FROM (SELECT * REPLACE (IF(isnan(value), NULL, value) AS value) FROM gauge_readings)
WHERE channel_id IS NOT NULL AND read_at IS NOT NULL
WINDOW deliveries AS (PARTITION BY site_id, channel_id, read_at ORDER BY received_at, value NULLS LAST)
QUALIFY coalesce(received_at::DATE - lag(received_at::DATE) OVER deliveries > 61, TRUE)
