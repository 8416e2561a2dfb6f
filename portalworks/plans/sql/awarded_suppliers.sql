-- Each supplier of an awarded tender, with the address that it has or inherits.
SELECT *, nullif(array_to_string([nullif(trim(piece, ' '), '') FOR piece IN [
        coalesce(entry.street, street), coalesce(entry.city, city), coalesce(entry.province, province),
        coalesce(entry.country, country), coalesce(entry.postal_code, postal_code)]], ', '), '') AS supplier_address
FROM (
    SELECT *, unnest(suppliers) AS entry, generate_subscripts(suppliers, 1)::INT AS supplier_no
    FROM posted_tenders
    WHERE status = 'Awarded'
)
