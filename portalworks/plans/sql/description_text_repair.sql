SELECT row_id, fixed AS description, fixed IS DISTINCT FROM raw AS changed
FROM (
    SELECT row_id, description AS raw,
        trim(replace(replace(translate(description, chr(0) || chr(10) || chr(146), '  '''), '<br />', ''), '&amp;', '&'),
            E' \t\n\r\f' || chr(11)) AS fixed
    FROM permits
)
