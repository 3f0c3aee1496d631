-- Supplier references of raw orders read as integers by the same rule as order ids.
WITH parsed AS (
    SELECT
        order_id,
        supplier_id AS raw_supplier_id,
        CASE WHEN regexp_full_match(trim(supplier_id, ' '), '[0-9]+(\.0+)?')
             THEN TRY_CAST(split_part(trim(supplier_id, ' '), '.', 1) AS BIGINT) END AS supplier_id
    FROM purchase_orders
)
SELECT
    order_id,
    raw_supplier_id,
    supplier_id,
    CASE WHEN supplier_id IS NOT NULL THEN NULL
         WHEN raw_supplier_id IS NULL THEN 'missing_supplier_id'
         ELSE 'invalid_supplier_id' END AS quarantine_reason
FROM parsed
