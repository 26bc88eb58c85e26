-- Wallet credits for the delivery guarantee, with the order id that ends their text.
SELECT *, string_split(reason_info, ' ')[-1] AS order_id
FROM wallet_transactions
WHERE reason = 3 AND is_credit = 1
    AND contains(reason_info, 'Priority Delivery Guarantee against order')
