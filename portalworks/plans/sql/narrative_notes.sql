WITH pieces AS (
    SELECT number AS measure_id, unnest(split(entry.value, '<br /><br />')) AS piece
    FROM (SELECT unnest(map_entries(narratives)) AS entry FROM dashboards)
    JOIN dashboard_numbers ON text = entry.key
    WHERE length(entry.value) > 10
), labelled AS (
    SELECT measure_id, regexp_extract(replace(trim(replace(piece, '<br />', ''), E' \t\n\r\f' || chr(11)), '&amp;', '&'),
        '^\[([A-Za-z]+|Quarter \d) (\d{4})\]([^\n]+)$', ['label', 'year', 'note']) AS found
    FROM pieces
)
SELECT measure_id, TRY_CAST(found.year AS INT) AS year,
    CASE WHEN found.label = 'Annual' THEN TRY_CAST(found.year AS INT)
        WHEN found.label LIKE 'Quarter _' THEN TRY_CAST(found.label[-1] AS INT)
        ELSE coalesce(
            list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
                'October', 'November', 'December'], found.label),
            list_position(['Winter', 'Spring', 'Summer', 'Fall'], found.label)) END AS period,
    found.note
FROM labelled
WHERE period IS NOT NULL
