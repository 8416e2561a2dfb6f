SELECT extract_date,
    CASE WHEN row_number() OVER runs = 1 THEN 'created'
        WHEN content IS NOT DISTINCT FROM lag(content) OVER runs THEN 'unchanged' ELSE 'replaced' END AS action,
    rows_read, rows_rejected, rows_read - rows_rejected AS rows_stored
FROM (
    SELECT extract_date, count(*) AS rows_read, count(*) FILTER (len(bad) > 0) AS rows_rejected,
        list_sort(list(to_json((permit_num, revision_num, permit_type, address, status, description, units, roof_area,
            applied, issued, completed, edited, latitude, longitude))::VARCHAR) FILTER (len(bad) = 0)) AS content
    FROM typed_permits
    GROUP BY extract_date
)
WINDOW runs AS (ORDER BY extract_date)
