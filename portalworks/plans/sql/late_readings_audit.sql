WITH judged AS (
    SELECT site_id, read_at, received_at < TIMESTAMP '2025-12-20' AS is_loaded,
        NOT is_loaded AND read_at <= max(read_at) FILTER (is_loaded) OVER () AS is_missed
    FROM timed_readings
    WHERE read_at <= TIMESTAMP '2025-12-20'
)
SELECT site_id, count(*) FILTER (is_loaded) AS loaded_rows, count(*) FILTER (is_missed) AS missed_rows,
    min(read_at) FILTER (is_missed) AS backfill_from,
    strftime(max(read_at) FILTER (is_loaded) + INTERVAL 1 SECOND, '%Y%m%d%H%M%S') AS site_resume_from
FROM judged
GROUP BY site_id
