-- Raw order ids read as integers: spaces trimmed, digits with an optional
-- all-zero fraction, within bigint range; anything else is NULL and tagged.
WITH parsed AS (
    SELECT
        order_id AS raw_order_id,
        CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]+(\.0+)?')
             THEN TRY_CAST(split_part(trim(order_id, ' '), '.', 1) AS BIGINT) END AS order_id
    FROM purchase_orders
)
SELECT
    raw_order_id,
    order_id,
    CASE WHEN order_id IS NOT NULL THEN NULL
         WHEN raw_order_id IS NULL THEN 'missing_order_id'
         ELSE 'invalid_order_id' END AS quarantine_reason
FROM parsed
