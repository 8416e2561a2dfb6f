WITH periods AS (
    SELECT points.*, target FROM measure_points AS points LEFT JOIN dashboard_targets USING (measure_id, year, period)
    UNION ALL BY NAME
    SELECT * EXCLUDE (page_id)
    FROM (FROM dashboard_targets ANTI JOIN measure_points USING (measure_id, year, period))
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (year, period, measure_value) FROM measure_points) USING (measure_id)
)
SELECT periods.*, note FROM periods LEFT JOIN narrative_notes USING (measure_id, year, period)
