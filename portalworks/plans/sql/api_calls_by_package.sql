SELECT coalesce(
        (SELECT min(package) FROM public_packages WHERE package = called_id),
        (SELECT min(package) FROM public_packages WHERE package_id = called_id),
        (SELECT min(package) FROM public_resources WHERE resource.id = called_id),
        '(unknown)') AS package,
    strftime(usage_date, '%Y%m') AS month,
    count(*) AS entries, sum(coalesce(calls, 0))::BIGINT AS calls, count(DISTINCT usage_date) AS active_days
FROM called_ids
GROUP BY 1, 2
