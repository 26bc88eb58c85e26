-- Each partner row's kind of retailer.
SELECT partner_id,
    CASE
        WHEN 1 IN (is_retailer_franchise_fofo, is_retailer_franchise_coco) THEN 'Franchise Retailer'
        WHEN is_retailer_inclinincpharmacy = 1 THEN 'InClinic Pharmacy'
        ELSE 'Others'
    END AS retailer_type
FROM partners
