-- Bonus users numbered afresh by source id.
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id, CAST(id AS BIGINT) AS source_id, order_user_id
FROM bonus_users
