SELECT document_number AS workspace_number, supplier_no, reason,
    nullif(replace(date_awarded, chr(10), ' '), '') AS contract_date, nullif(entry.bidder, '') AS supplier,
    nullif(entry.amount, '') AS contract_amount, supplier_address, divisions, wards
FROM awarded_suppliers
WHERE kind = 'non_competitive'
