-- Each target under a numeric key.
SELECT page_id, number AS measure_id, goal.y AS year, goal.p AS period, IF(isnan(goal.v), NULL, goal.v) AS target
FROM (
    SELECT page_id, entry.key AS text, unnest(entry.value) AS goal
    FROM (SELECT page_id, unnest(map_entries(targets)) AS entry FROM dashboards)
)
JOIN dashboard_numbers USING (text)
