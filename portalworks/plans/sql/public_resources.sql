-- Each resource of a public package.
SELECT *, coalesce(lower(resource.datastore_active) = 'true', FALSE) AS is_stored,
    coalesce(nullif(resource.last_modified, ''), resource.created) AS changed,
    coalesce(resource.cache_updated, '') = '' OR coalesce(resource.cache_updated[:19] < changed[:19], FALSE) AS is_stale,
    (SELECT count(*) FROM store_records WHERE resource_id = resource.id) AS row_count
FROM (
    SELECT * EXCLUDE (resources, stamp, iso_time),
        unnest(resources) AS resource, generate_subscripts(resources, 1)::INT AS resource_no
    FROM public_packages
)
