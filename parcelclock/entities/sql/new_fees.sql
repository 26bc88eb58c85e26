-- The priority fees of new-system orders.
SELECT * FROM flatten_child_commitments WHERE kind = 'charge' AND entry_type = 'EXPRESS_CHARGE'
