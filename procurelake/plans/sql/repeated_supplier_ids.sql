-- Supplier ids on two or more rows; distinct_versions counts distinct whole rows
-- (SELECT DISTINCT treats NULL as equal to NULL).
WITH occurrences AS (
    SELECT supplier_id, count(*) AS occurrences
    FROM suppliers
    GROUP BY supplier_id
    HAVING count(*) >= 2
),
versions AS (
    SELECT supplier_id, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * FROM suppliers)
    GROUP BY supplier_id
)
SELECT o.supplier_id, o.occurrences, v.distinct_versions
FROM occurrences o JOIN versions v USING (supplier_id)
