SELECT * FROM dashboard_targets
WHERE NOT EXISTS (
    FROM (SELECT measure.id, unnest(measure.vs) AS point FROM dashboard_measures)
    WHERE id = measure_id AND point.y = year AND point.p = period
)
