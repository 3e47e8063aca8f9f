-- User dimension keyed by login.
SELECT CAST(id AS BIGINT) AS id, user_id, user_name, user_login FROM dm_users
