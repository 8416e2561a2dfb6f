SELECT document_number, document_type, category, issued.day AS issue_date, closing.day AS submission_deadline,
    description, divisions, wards, buyer_name
FROM posted_tenders AS tender
LEFT JOIN calendar_days AS issued ON issued.text = tender.issue_date
LEFT JOIN calendar_days AS closing ON closing.text = closing_date
WHERE kind = 'solicitation' AND status = 'Open'
    AND (coalesce(tender.issue_date, '') = '' OR issued.day IS NOT NULL)
    AND (coalesce(closing_date, '') = '' OR closing.day IS NOT NULL)
