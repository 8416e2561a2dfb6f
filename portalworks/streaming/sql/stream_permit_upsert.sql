SELECT permit_num, revision_num, row_id, extract_date, status, address, units
FROM permits
WHERE permit_num <> '' AND revision_num <> ''
QUALIFY row_number() OVER (PARTITION BY permit_num, revision_num ORDER BY extract_date DESC, row_id DESC) = 1
