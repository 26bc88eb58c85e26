-- The cashback that new-system orders offer for a breach.
SELECT * FROM flatten_child_commitments
WHERE kind = 'gratification' AND entry_type = 'PRIORITY_DELIVERY_BREACH'
