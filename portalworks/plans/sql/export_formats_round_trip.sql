SELECT unnest(['csv', 'json', 'parquet']) AS export_format, row_id, extract_date, permit_num, address, description
FROM typed_permits
