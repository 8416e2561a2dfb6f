WITH facts AS (
    SELECT package, resource_no, resource.fields,
        list_filter(['notes', 'topics', 'owner_email', 'information_url'],
            lambda name, i: coalesce([notes, topics, owner_email, information_url][i], '') = '') AS blanks,
        coalesce(contains(owner_email, 'portal@city.example'), FALSE) AS is_generic,
        (4 - len(blanks) - is_generic::INT) / 4 AS share,
        len(resource.fields) > 0 AND NOT holds_files AS has_columns,
        [field.id FOR field IN resource.fields
            IF coalesce(field.notes, '') = '' AND field.id IS DISTINCT FROM 'geometry'] AS bare
    FROM public_resources
)
SELECT package, resource_no, IF(has_columns, (share + 1 - len(bare) / len(fields)) / 2, share) AS metadata,
    concat(
        IF(len(blanks) > 0, '~metadata_missing:' || array_to_string(blanks, ','), ''),
        IF(is_generic, '~owner_is_opendata', ''),
        CASE WHEN has_columns IS NOT TRUE THEN ''
            WHEN len([1 FOR field IN fields IF field.notes <> '']) = 0 THEN '~all_data_def_missing'
            WHEN len(bare) > 0 THEN concat('~missing_def_cols:', array_to_string(bare, ',')) END) AS metadata_code
FROM facts
