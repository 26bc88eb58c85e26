-- The warehouse rows that the report reads.
SELECT * FROM warehouse_orders
WHERE dt >= DATE '2024-05-01' AND (order_category IN ('B2B_CD', 'B2B2B_CD')) IS NOT TRUE
