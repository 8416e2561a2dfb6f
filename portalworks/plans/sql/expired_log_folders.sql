SELECT worker, folder, (DATE '2026-09-01' - TRY_CAST(folder AS DATE))::INT AS age_days,
    count(*) AS file_count, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT split(path, '/')[2] AS worker, split(path, '/')[3] AS folder, size_bytes FROM landed_files WHERE feed = 'logs')
WHERE folder ~ '\d{4}-\d\d-\d\d' AND TRY_CAST(folder AS DATE) BETWEEN DATE '0001-01-01' AND DATE '2026-08-01'
GROUP BY ALL
