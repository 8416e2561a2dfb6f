-- The timed readings of each site's only rainfall channel.
WITH gauges AS (
    SELECT * FROM (SELECT site_id, name AS site_name, longitude, latitude, unnest(channels) AS channel FROM gauge_sites)
    WHERE lower(channel.name) = 'rainfall'
    QUALIFY count(*) OVER (PARTITION BY site_id) = 1
)
SELECT site_id, site_name, longitude, latitude, read_at, value AS rainfall, received_at
FROM timed_readings JOIN gauges USING (site_id)
WHERE channel_id = channel.id
