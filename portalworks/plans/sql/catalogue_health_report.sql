SELECT package, owner_division, count(resource_no) AS stored_tables, coalesce(sum(row_count), 0)::BIGINT AS stored_rows,
    count(*) FILTER (row_count = 0) AS empty_tables, count(*) FILTER (is_stale) AS stale_exports,
    count(*) FILTER (is_manual) AS manual_tables, coalesce(days > period, FALSE) AS overdue
FROM public_packages
LEFT JOIN (
    SELECT package, resource_no, row_count, is_stale,
        NOT EXISTS (FROM config_entries WHERE package_name = package AND entry.name = resource.name) AS is_manual
    FROM public_resources
    WHERE is_stored
) USING (package)
WHERE is_active
GROUP BY package, owner_division, days, period
