-- The public packages, with the whole days since their last refresh.
SELECT * EXCLUDE (name), name AS package, lower(refresh_rate) AS rate,
    lower(is_retired) IS DISTINCT FROM 'true' AS is_active,
    coalesce(dataset_category IN ('Document', 'Website'), FALSE) AS holds_files,
    floor(date_diff('microsecond', iso_time, TIMESTAMP '2026-09-01') / 86400e6)::INT AS days,
    MAP {'daily': 1, 'weekly': 7, 'monthly': 30, 'quarterly': 91, 'semi-annually': 182, 'annually': 365}[rate] AS period
FROM packages LEFT JOIN catalogue_times ON stamp = last_refreshed
WHERE portal = 'public'
