SELECT usage_date, nullif(uri, '') AS uri, nullif(called_id, '') AS called_id, calls
FROM (
    SELECT * FROM called_ids
    UNION ALL
    SELECT usage_date, uri, NULL, cnt FROM api_usage WHERE pids IS NULL AND rids IS NULL AND ids IS NULL
)
WHERE usage_date BETWEEN DATE '2026-01-01' AND DATE '2026-08-30'
