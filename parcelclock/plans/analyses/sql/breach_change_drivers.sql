WITH judged_pairs AS (
    SELECT order_id, order_placed_at::DATE >= DATE '2024-06-17' AS is_after,
        s.delivered_time > deadline AS late,
        unnest(['delivery_city_name', 'partner_id', 'delivery_type', 'partner']) AS dimension,
        unnest([delivery_city_name, partner_id::VARCHAR, delivery_type, partner]) AS dimension_value
    FROM priority_rows
    JOIN shipments s USING (reference_id)
    WHERE late IS NOT NULL AND order_placed_at::DATE BETWEEN DATE '2024-06-03' AND DATE '2024-06-30'
),
period_counts AS (
    SELECT dimension, dimension_value,
        count(DISTINCT order_id) FILTER (NOT is_after) AS judged_before,
        count(DISTINCT order_id) FILTER (NOT is_after AND late) AS breached_before,
        count(DISTINCT order_id) FILTER (is_after) AS judged_after,
        count(DISTINCT order_id) FILTER (is_after AND late) AS breached_after
    FROM judged_pairs
    GROUP BY ALL
),
period_rates AS (
    SELECT *,
        if(judged_before > 0, breached_before / judged_before, breached_after / judged_after) AS r0,
        if(judged_after > 0, breached_after / judged_after, r0) AS r1,
        judged_before / greatest(sum(judged_before) OVER (PARTITION BY dimension), 1) AS s0,
        judged_after / greatest(sum(judged_after) OVER (PARTITION BY dimension), 1) AS s1
    FROM period_counts
)
SELECT * EXCLUDE (r0, r1, s0, s1),
    (r1 - r0) * (s0 + s1) / 2 AS rate_effect, (s1 - s0) * (r0 + r1) / 2 AS mix_effect
FROM period_rates
