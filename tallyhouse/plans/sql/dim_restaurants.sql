-- Restaurant dimension.
SELECT CAST(id AS BIGINT) AS id, restaurant_id, restaurant_name, active_from, active_to FROM dm_restaurants
