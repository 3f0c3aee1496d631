-- Incidents whose parsed order id is set but matches no parsed raw order id.
WITH incident_ids AS (
    SELECT
        incident_id,
        order_id AS raw_order_id,
        CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]+(\.0+)?')
             THEN TRY_CAST(split_part(trim(order_id, ' '), '.', 1) AS BIGINT) END AS order_id
    FROM incidents
),
order_ids AS (
    SELECT
        CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]+(\.0+)?')
             THEN TRY_CAST(split_part(trim(order_id, ' '), '.', 1) AS BIGINT) END AS order_id
    FROM purchase_orders
)
SELECT incident_id, raw_order_id, order_id
FROM incident_ids i
WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_ids o WHERE o.order_id = i.order_id)
