-- Staged couriers with the first name seen.
SELECT courier_id, courier_name FROM stg_couriers
