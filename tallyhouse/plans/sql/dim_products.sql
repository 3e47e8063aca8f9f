-- Product dimension with validity ranges.
SELECT CAST(id AS BIGINT) AS id, CAST(restaurant_id AS BIGINT) AS restaurant_id, product_id, product_name,
       product_price, active_from, active_to
FROM dm_products
