WITH lines AS (
    SELECT extract_date, permit_num, revision_num, [permit_type, address, status, description, units, roof_area,
        applied, issued, completed, edited, latitude, longitude] AS cells
    FROM permits
    WHERE permit_num <> '' AND revision_num <> ''
    QUALIFY row_number() OVER (PARTITION BY extract_date, permit_num, revision_num ORDER BY row_id DESC) = 1
), was AS (
    SELECT later, permit_num, revision_num, cells AS old_cells FROM lines JOIN extract_pairs ON extract_date = earlier
), now AS (
    SELECT later, permit_num, revision_num, cells AS new_cells FROM lines JOIN extract_pairs ON extract_date = later
)
SELECT later AS extract_date, permit_num, revision_num,
    CASE WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'removed' ELSE 'changed' END AS change,
    IF(change = 'changed', array_to_string(list_filter(
        ['permit_type', 'address', 'status', 'description', 'units', 'roof_area',
            'applied', 'issued', 'completed', 'edited', 'latitude', 'longitude'],
        lambda name, i: old_cells[i] IS DISTINCT FROM new_cells[i]), ','), NULL) AS changed_columns
FROM was FULL JOIN now USING (later, permit_num, revision_num)
WHERE old_cells IS DISTINCT FROM new_cells
