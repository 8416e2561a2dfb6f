SELECT run_day, mode, count(DISTINCT package) AS package_count, count(package) AS resource_count
FROM (SELECT DATE '2026-09-01' + range::INT AS run_day, IF(isodow(run_day) = 2, 'all', 'daily') AS mode FROM range(7))
LEFT JOIN (SELECT * FROM public_resources WHERE is_active AND (holds_files OR is_stored))
    ON mode = 'all' OR refresh_rate = 'Daily'
GROUP BY run_day, mode
