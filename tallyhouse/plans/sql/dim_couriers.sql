-- Courier dimension.
SELECT CAST(id AS BIGINT) AS id, courier_id, courier_name FROM dm_couriers
