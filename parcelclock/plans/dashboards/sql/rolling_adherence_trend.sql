WITH daily AS (
    SELECT delivery_city_name, order_placed_at::DATE AS placed,
        count(DISTINCT order_id) AS seen, count(DISTINCT order_id) FILTER (late) AS failed
    FROM priority_pairs
    WHERE delivery_city_name IS NOT NULL AND order_placed_at IS NOT NULL AND late IS NOT NULL
    GROUP BY ALL
),
aged AS (
    SELECT *, order_date - placed AS age
    FROM (SELECT *, DATE '2024-05-01' + unnest(range(61))::INT AS order_date FROM daily)
)
SELECT delivery_city_name, order_date,
    sum(if(age = 0, seen, 0))::BIGINT AS judged,
    sum(if(age = 0, failed, 0))::BIGINT AS breached,
    sum(failed) FILTER (age BETWEEN 0 AND 6) / sum(seen) FILTER (age BETWEEN 0 AND 6) AS rate_7d,
    sum(failed) FILTER (age BETWEEN 7 AND 13) / sum(seen) FILTER (age BETWEEN 7 AND 13)
        AS previous_rate_7d
FROM aged
GROUP BY ALL
