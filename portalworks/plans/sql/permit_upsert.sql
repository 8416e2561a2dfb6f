SELECT permit_num, revision_num, row_id, extract_date, status, units, roof_area, applied, issued, edited
FROM typed_permits
WHERE len(bad) = 0 AND permit_num IS NOT NULL AND revision_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY permit_num, revision_num ORDER BY extract_date DESC, row_id DESC) = 1
