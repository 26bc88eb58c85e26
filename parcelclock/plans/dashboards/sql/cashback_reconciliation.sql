WITH settled AS (
    SELECT o.order_id, breached, count(c.id) AS credits,
        coalesce(sum(c.amount), 0)::DECIMAL(20, 2) AS credited_amount
    FROM (
        SELECT order_id, bool_or(delivery > deadline) IS TRUE AS breached
        FROM reported_pairs
        GROUP BY order_id
    ) o
    LEFT JOIN guarantee_credits c ON c.order_id = o.order_id AND c.dt >= DATE '2024-05-01'
    GROUP BY ALL
)
SELECT order_id, credits, credited_amount,
    if(breached, ['unpaid', 'paid', 'paid_repeatedly'][least(credits, 2) + 1],
        'paid_without_breach')
        AS outcome
FROM settled
WHERE breached OR credits > 0
