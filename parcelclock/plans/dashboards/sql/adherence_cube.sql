-- The least of a partner's labels is also the first that applies.
WITH labelled AS (
    SELECT p.*, coalesce(kind, 'Others') AS retailer_type
    FROM priority_pairs p
    LEFT JOIN (SELECT partner_id, min(retailer_type) AS kind FROM retailer_types GROUP BY ALL)
        USING (partner_id)
)
SELECT *, breached / nullif(judged, 0) AS breach_rate
FROM (
    SELECT grouping(mercury_client, delivery_type, retailer_type)::INT AS grouping_level,
        mercury_client, delivery_type, retailer_type,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (late IS NOT NULL) AS judged,
        count(DISTINCT order_id) FILTER (late) AS breached
    FROM labelled
    GROUP BY CUBE (mercury_client, delivery_type, retailer_type)
)
WHERE orders > 0
