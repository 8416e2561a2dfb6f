WITH checks AS (
    SELECT package, resource_no, resource.id AS resource_id,
        count(*) FILTER (loaded_at < TIMESTAMP '2026-09-01') AS loaded_rows,
        coalesce(iso_time < TIMESTAMP '2026-03-01', TRUE)
            AND count(*) FILTER (loaded_at < TIMESTAMP '2026-03-01') = 0 AS was_empty,
        coalesce(iso_time < TIMESTAMP '2026-09-01', TRUE) AND loaded_rows = 0 AS is_empty
    FROM public_resources
    LEFT JOIN catalogue_times ON stamp = resource.created
    LEFT JOIN store_records ON store_records.resource_id = resource.id
    WHERE resource.url_type = 'datastore'
    GROUP BY package, resource_no, resource.id, iso_time
)
SELECT package, resource_no, resource_id,
    CASE WHEN NOT was_empty THEN 'newly_empty' WHEN is_empty THEN 'still_empty' ELSE 'recovered' END AS transition,
    loaded_rows AS row_count
FROM checks
WHERE was_empty OR is_empty
