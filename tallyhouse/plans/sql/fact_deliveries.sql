-- Delivery fact.
SELECT CAST(id AS BIGINT) AS id, order_id, delivery_id, CAST(courier_id AS BIGINT) AS courier_id, address,
       CAST(delivery_ts_id AS BIGINT) AS delivery_ts_id, rate, order_sum, tip_sum
FROM dm_delivery
