-- The order rows on which the report is anchored.
SELECT * FROM priority_rows
WHERE dt >= DATE '2024-05-01'
    AND mercury_client IN ('PE', 'MP', 'MP-OTC', 'MP-MARG')
    AND (order_category IN ('B2B_CD', 'B2B2B_CD')) IS NOT TRUE
