SELECT year, 'precipitation-data-' || year AS resource_name, count(*) AS row_count,
    min(read_at) AS first_read_at, max(read_at) AS last_read_at, year IN (2025, 2026) AS rewritten
FROM (SELECT *, year(read_at)::INT AS year FROM timed_readings)
WHERE year IN (2025, 2026) OR received_at < TIMESTAMP '2025-01-10'
GROUP BY year
