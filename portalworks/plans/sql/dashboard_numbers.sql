-- Every text on the dashboard that reads as a float, with its value.
WITH texts AS (
    SELECT unnest(map_keys(targets)) AS text FROM dashboards
    UNION SELECT unnest(map_keys(narratives)) FROM dashboards
    UNION SELECT unnest([measure.yv, measure.bv]) FROM dashboard_measures
    UNION SELECT unnest(flatten([[point.yv, point.bv] FOR point IN measure.vs])) FROM dashboard_measures
)
SELECT text, TRY_CAST(text AS DOUBLE) AS number
FROM texts
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
