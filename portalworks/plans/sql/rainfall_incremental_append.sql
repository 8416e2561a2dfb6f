WITH first_run AS (
    SELECT * FROM rain_readings WHERE received_at < TIMESTAMP '2025-12-20' AND read_at <= TIMESTAMP '2025-12-20'
)
SELECT * EXCLUDE (received_at), DATE '2025-12-20' AS loaded_on FROM first_run
UNION ALL
SELECT * EXCLUDE (received_at), DATE '2026-09-01'
FROM rain_readings
WHERE received_at < TIMESTAMP '2026-09-01' AND read_at <= TIMESTAMP '2026-09-01'
    AND coalesce(read_at > (SELECT max(read_at) FROM first_run), TRUE)
