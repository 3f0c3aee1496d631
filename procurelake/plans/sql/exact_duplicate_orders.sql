-- Groups of identical raw order rows (all six columns, NULL equal to NULL).
SELECT
    order_id,
    supplier_id,
    order_date,
    delivery_date_actual,
    CAST(len(items) AS INTEGER) AS item_count,
    count(*) AS copies,
    count(*) - 1 AS rejected
FROM purchase_orders
GROUP BY order_id, supplier_id, order_date, delivery_date_expected, delivery_date_actual, items
