-- NULL or blank (only spaces) values per supplier column, before cleaning.
SELECT
    count(*) FILTER (WHERE supplier_id IS NULL) AS supplier_id,
    count(*) FILTER (WHERE supplier_name IS NULL OR trim(supplier_name, ' ') = '') AS supplier_name,
    count(*) FILTER (WHERE city IS NULL OR trim(city, ' ') = '') AS city,
    count(*) FILTER (WHERE country IS NULL OR trim(country, ' ') = '') AS country,
    count(*) FILTER (WHERE country_code IS NULL OR trim(country_code, ' ') = '') AS country_code,
    count(*) FILTER (WHERE phone_number IS NULL OR trim(phone_number, ' ') = '') AS phone_number,
    count(*) FILTER (WHERE contact_email IS NULL OR trim(contact_email, ' ') = '') AS contact_email,
    count(*) FILTER (WHERE created_at IS NULL OR trim(created_at, ' ') = '') AS created_at,
    count(*) FILTER (WHERE updated_at IS NULL OR trim(updated_at, ' ') = '') AS updated_at,
    count(*) FILTER (WHERE contact_name IS NULL OR trim(contact_name, ' ') = '') AS contact_name,
    count(*) FILTER (WHERE contact_surname IS NULL OR trim(contact_surname, ' ') = '') AS contact_surname
FROM suppliers
