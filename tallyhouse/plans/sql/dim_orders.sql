-- Order dimension.
SELECT CAST(id AS BIGINT) AS id, order_key, CAST(user_id AS BIGINT) AS user_id,
       CAST(restaurant_id AS BIGINT) AS restaurant_id, CAST(timestamp_id AS BIGINT) AS timestamp_id, order_status
FROM dm_orders
