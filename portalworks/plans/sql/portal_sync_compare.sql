WITH pairs AS (
    SELECT name AS package, count(*) AS sides, min(portal) AS portal, count(DISTINCT coalesce(len(resources), 0)) AS sizes
    FROM packages
    WHERE portal IN ('staging', 'public')
    GROUP BY name
), held AS (
    SELECT package, portal, unnest(['name', 'datastore_active', 'format', 'last_modified', 'state', 'id']) AS field,
        unnest([entry.name, entry.datastore_active, entry.format, entry.last_modified, entry.state, entry.id]) AS cell
    FROM (SELECT name AS package, portal, unnest(resources) AS entry FROM packages)
    WHERE package IN (SELECT package FROM pairs WHERE sides = 2)
)
SELECT package, IF(sides = 1, 'only_' || portal, 'resource_count') AS difference FROM pairs WHERE sides = 1 OR sizes = 2
UNION
SELECT package, field
FROM (
    SELECT package, field, cell FROM held WHERE portal = 'staging'
    EXCEPT SELECT package, field, cell FROM held WHERE portal = 'public'
)
