-- One row per product payment of each readable bonus transaction.
SELECT CAST(event_id AS BIGINT) AS event_id, pos, user_key, order_key, order_date, product_id, product_name,
       quantity, price, product_cost, bonus_payment, bonus_grant
FROM payment_flat
