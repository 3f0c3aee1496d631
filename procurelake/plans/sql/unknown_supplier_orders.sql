-- Raw orders whose parsed supplier id is NULL or absent from the supplier master.
WITH parsed AS (
    SELECT
        order_id,
        supplier_id AS raw_supplier_id,
        CASE WHEN regexp_full_match(trim(supplier_id, ' '), '[0-9]+(\.0+)?')
             THEN TRY_CAST(split_part(trim(supplier_id, ' '), '.', 1) AS BIGINT) END AS supplier_id
    FROM purchase_orders
)
SELECT order_id, raw_supplier_id, supplier_id, 'supplier_id_not_in_reference' AS quarantine_reason
FROM parsed p
WHERE p.supplier_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id)
