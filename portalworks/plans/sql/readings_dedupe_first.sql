SELECT *, count(*) OVER (PARTITION BY site_id, channel_id, read_at) AS deliveries
FROM (SELECT * REPLACE (IF(isnan(value), NULL, value) AS value) FROM gauge_readings)
WHERE channel_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, channel_id, read_at ORDER BY received_at, value NULLS LAST) = 1
