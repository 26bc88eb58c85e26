WITH all_fees AS (
    SELECT order_id, fee FROM old_charges UNION ALL SELECT external_id, amount FROM new_fees
),
weekly AS (
    SELECT date_trunc('week', placed)::DATE AS week_start, count(*) AS orders,
        coalesce(sum(fee), 0)::DECIMAL(20, 2) AS fees,
        coalesce(sum(paid), 0)::DECIMAL(20, 2) AS cashback
    FROM (SELECT order_id, min(order_placed_at) AS placed FROM priority_rows GROUP BY ALL)
    LEFT JOIN (SELECT order_id, max(fee) AS fee FROM all_fees GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM guarantee_credits GROUP BY ALL)
        USING (order_id)
    WHERE placed IS NOT NULL
    GROUP BY ALL
)
SELECT *, (fees - cashback)::DECIMAL(20, 2) AS margin,
    (sum(fees - cashback) OVER (ORDER BY week_start))::DECIMAL(20, 2) AS running_margin
FROM weekly
