SELECT document_number, supplier_no, category, description, nullif(entry.bidder, '') AS supplier,
    nullif(entry.amount, '') AS award, day AS date_awarded, supplier_address, divisions, wards
FROM awarded_suppliers AS tender
LEFT JOIN calendar_days ON text = coalesce(entry.date_awarded, tender.date_awarded)
WHERE kind = 'solicitation' AND (coalesce(entry.date_awarded, tender.date_awarded, '') = '' OR day IS NOT NULL)
