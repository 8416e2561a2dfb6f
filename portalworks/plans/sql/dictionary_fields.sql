SELECT ticket_key, field_no,
    IF(renames, NULL, coalesce(nullif(entry.source_name, ''), nullif(entry.desired_name, ''))) AS field_id,
    IF(renames, nullif(entry.source_name, ''), NULL) AS source_name,
    IF(renames, nullif(entry.desired_name, ''), NULL) AS target_name,
    entry.type AS field_type, entry.description AS notes
FROM (
    SELECT ticket_key, dictionary[1].source_name <> '' AND dictionary[1].desired_name <> '' AS renames,
        unnest(dictionary) AS entry, generate_subscripts(dictionary, 1)::INT AS field_no
    FROM tickets
)
