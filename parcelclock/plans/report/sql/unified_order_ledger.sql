SELECT 'old' AS order_system, order_id, 'fee' AS entry_kind, fee AS amount,
    created_at::DATE AS entry_date
FROM old_charges
UNION ALL
SELECT 'old', order_id, 'cashback',
    try_cast(regexp_replace(plain_amount, '(\.\d\d)\d+', '\1') AS DECIMAL(10, 2)), dt
FROM old_cashbacks
UNION ALL SELECT 'new', external_id, 'fee', amount, dt FROM new_fees
UNION ALL SELECT 'new', external_id, 'cashback', amount, dt FROM new_offers
