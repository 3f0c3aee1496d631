-- Orders promised or delivered before they were placed, each row judged on its
-- own dates. Dates are read by the accepted styles (y-m-d, y/m/d, d-m-y,
-- y-m-dTHH:MM:SS) as in parse_order_dates.sql; NULL or equal dates are not early.
WITH parsed AS (
    SELECT
        order_id,
        list_transform(
            [order_date, delivery_date_expected, delivery_date_actual],
            lambda raw: CASE
                WHEN regexp_full_match(trim(raw, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     OR regexp_full_match(trim(raw, ' '), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                    THEN regexp_replace(trim(raw, ' '), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$', '\1-0\2-0\3')
                WHEN regexp_full_match(trim(raw, ' '), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})')
                    THEN regexp_replace(trim(raw, ' '), '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', '\3-0\2-0\1')
                WHEN regexp_full_match(trim(raw, ' '), '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN regexp_replace(trim(raw, ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T.*$', '\1-0\2-0\3')
            END
        ) AS padded
    FROM purchase_orders
),
dated AS (
    -- '\1-0\2-0\3' pads every part with one zero; the last two digits are the value.
    SELECT
        order_id,
        list_transform(padded, lambda p: TRY_CAST(
            split_part(p, '-', 1) || '-' || right(split_part(p, '-', 2), 2) || '-' || right(split_part(p, '-', 3), 2)
            AS DATE)) AS d
    FROM parsed
)
SELECT
    order_id,
    d[1] AS order_date,
    coalesce(d[2] < d[1], false) AS expected_before_order,
    coalesce(d[3] < d[1], false) AS actual_before_order,
    CASE WHEN d[2] < d[1] THEN 'delivery_date_expected_before_order_date'
         WHEN d[3] < d[1] THEN 'delivery_date_actual_before_order_date' END AS quarantine_reason
FROM dated
