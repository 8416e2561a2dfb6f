SELECT site_id, count(*) AS row_count, count(*) - count(value) AS null_values,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT site_id, IF(isnan(value), NULL, value) AS value FROM gauge_readings)
GROUP BY site_id
