-- The tenders that may be shown, with their text on one line and their lists joined.
SELECT * EXCLUDE (document_number, document_type, category, description, buyer_name, reason, divisions, wards),
    nullif(replace(COLUMNS('document_number|document_type|category|description|buyer_name|reason'), chr(10), ' '), ''),
    nullif(array_to_string(COLUMNS('^(divisions|wards)$'), ','), '')
FROM tenders
WHERE ready_for_posting = 'Yes'
