WITH lexicon AS (
    SELECT coalesce(flatten(list(regexp_split_to_array(body, '\r?\n'))), []) AS known FROM landed_files WHERE feed = 'words'
), fields AS (
    SELECT *, (SELECT known FROM lexicon) AS known, regexp_extract_all(lower(regexp_replace(
        regexp_replace(concat(field_id), '([A-Z][a-z])', '_\1', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g')), '[^-_\s]+') AS words
    FROM stored_column_profile
    WHERE row_count > 0
), tables AS (
    SELECT package, resource_no,
        avg((len([1 FOR word IN words IF list_contains(known, word)]) * 5 > len(words))::INT) AS clear,
        avg((NOT is_constant)::INT) AS varied,
        string_agg(field_id, ',' ORDER BY field_no) FILTER (is_constant) AS constant_ids
    FROM fields
    GROUP BY package, resource_no
)
SELECT package, resource_no, (IF(clear <= 0.5, clear, 1) + varied) / 2 AS usability,
    IF(clear <= 0.5, '~colnames_unclear', '') || IF(varied < 1, concat('~constant_cols:', constant_ids), '') AS usability_code
FROM tables
