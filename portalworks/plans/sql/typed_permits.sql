-- Every extract line with its values typed, and the bad ones listed.
SELECT *, list_filter([
        {'column_name': 'units', 'declared_type': 'int', 'raw_value': IF(units IS NULL, raw.units, NULL)},
        {'column_name': 'roof_area', 'declared_type': 'float', 'raw_value': IF(roof_area IS NULL, raw.roof_area, NULL)},
        {'column_name': 'applied', 'declared_type': 'date', 'raw_value': IF(applied IS NULL, raw.applied, NULL)},
        {'column_name': 'issued', 'declared_type': 'timestamp', 'raw_value': IF(issued IS NULL, raw.issued, NULL)},
        {'column_name': 'edited', 'declared_type': 'timestamp', 'raw_value': IF(edited IS NULL, raw.edited, NULL)},
        {'column_name': 'latitude', 'declared_type': 'float', 'raw_value': IF(latitude IS NULL, raw.latitude, NULL)},
        {'column_name': 'longitude', 'declared_type': 'float', 'raw_value': IF(longitude IS NULL, raw.longitude, NULL)}
    ], lambda cell: cell.raw_value <> '') AS bad
FROM (
    SELECT row_id, extract_date, permits AS raw,
        nullif(replace(COLUMNS('^(permit_num|revision_num|permit_type|address|status|description|completed)$'),
            chr(0), ' '), ''),
        IF(regexp_full_match(units, ' *[+-]?\d+ *'), TRY_CAST(units AS BIGINT), NULL) AS units,
        IF(regexp_full_match(COLUMNS('roof_area|latitude|longitude'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(COLUMNS('roof_area|latitude|longitude') AS DOUBLE)),
            TRY_CAST(COLUMNS('roof_area|latitude|longitude') AS DOUBLE), NULL),
        IF(regexp_full_match(applied, '\d\d?[-/]\d\d?[-/]\d{4}') AND applied NOT LIKE '%0000',
            try_strptime(replace(applied, '/', '-'), '%m-%d-%Y')::DATE, NULL) AS applied,
        IF(regexp_full_match(issued, '\d{4}[-/]\d\d?[-/]\d\d?[Tt]\d\d?:\d\d?:\d\d?') AND issued NOT LIKE '0000%',
            try_strptime(translate(issued, '/t', '-T'), '%Y-%m-%dT%H:%M:%S'), NULL) AS issued,
        IF(regexp_full_match(edited, ' *[+-]?\d+ *')
            AND TRY_CAST(edited AS BIGINT) BETWEEN -62135579038000 AND 253402318799999,
            timezone('America/New_York', to_timestamp(floor(TRY_CAST(edited AS BIGINT) / 1000))), NULL) AS edited
    FROM permits
)
